"""SQL expressions for fixed-size bitmap signatures of sets.

Each element hashes to one of 256 bits, stored in four bigint columns. Comparing two
bitmaps gives an upper bound on the intersection size, so a join can prune candidate pairs
before the shuffle with no false negatives (Sandes, Teodoro and Melo, 2020).
"""

WORD_COLUMNS = ("word_a", "word_b", "word_c", "word_d")

# The number of bits set in a row's bitmap.
BIT_COUNT = f"({' + '.join(f'bit_count({word})' for word in WORD_COLUMNS)})"

# The number of bits set in both of the bitmaps suffixed ``_1`` and ``_2``.
INTERSECTION_BIT_COUNT = (
    f"({' + '.join(f'bit_count({word}_1 & {word}_2)' for word in WORD_COLUMNS)})"
)

# An upper bound on the intersection size of those two sets. ``collisions`` counts a set's
# elements that hashed to a bit that was already set.
INTERSECTION_UPPER_BOUND = (
    f"({INTERSECTION_BIT_COUNT} + least(collisions_1, collisions_2))"
)


def bit_position(element: str) -> str:
    """Return SQL that hashes an element to its bit index."""
    return f"(hash({element}) & {64 * len(WORD_COLUMNS) - 1})"


def bitmap_agg_exprs(bit_index: str) -> list[str]:
    """Return SQL expressions that aggregate a column of bit indices into bitmap columns."""
    return [
        f"bit_or(if({bit_index} >> 6 = {word_index}, 1L << ({bit_index} & 63), 0L)) AS {word}"
        for word_index, word in enumerate(WORD_COLUMNS)
    ]


def may_contain(element: str) -> str:
    """Return a SQL membership test on the row's bitmap, with false positives as the only errors."""
    return has_bit(bit_position(element))


def has_bit(bit_index: str, suffix: str = "") -> str:
    """Return SQL that checks whether a bit is set in the bitmap columns with this ``suffix``."""
    cases = " ".join(
        f"WHEN {word_index} THEN {word}{suffix}"
        for word_index, word in enumerate(WORD_COLUMNS)
    )
    return f"getbit(CASE {bit_index} >> 6 {cases} END, {bit_index} & 63) = 1"
