"""Find secrets with two character Markov models, using built-in functions only.

One first-order chain describes random strings and one ordinary identifiers. Every long run of
key characters is scored by their log-likelihood ratio, and reported as ``random`` if that is
high. Three shapes are reported whatever the models say, since people also choose weak secrets:

- ``assign``: a name such as ``password`` or ``api_key`` with a value of 6 or more characters.
- ``access``: ``AKIA`` and 16 or more capitals or digits.
- ``hex``: 24 or more lower-case hexadecimal digits.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from footfall.llm.columns import sanitize_text
from footfall.llm.spans import find_matches

SHAPE_KINDS = ("assign", "access", "hex")
MIN_LENGTH = 16
# In nats: a run must be about 3,000 times as likely under the random model.
MIN_RATIO = 8.0

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEXADECIMAL = "[0-9a-f]{24,}"

# The characters of keys. State 0 is the start of a string, or any other character.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_N_STATES = len(_ALPHABET) + 1
_CHAR_CLASS_BY_STATE = ["^", *(family for family in _CHAR_CLASSES for _ in family)]
# The share of each probability that is spread evenly over a family of characters.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class RandomnessModel:
    """For each step from one character to the next, log P(random) - log P(ordinary)."""

    log_ratios: list[float]

    @classmethod
    def fit(
        cls, samples: DataFrame, token: str = "token", label: str = "is_random"
    ) -> Self:
        """Count the steps in all labelled strings; rows with a null are ignored.

        At most 2 * 67 * 67 counts leave the cluster.
        """
        steps = samples.select(label, explode(_steps(col(token)))).toDF("label", "step")
        counts = steps.groupBy("label", "step").count().collect()
        random, ordinary = (
            _log_probabilities(
                Counter({step: n for found, step, n in counts if found == wanted})
            )
            for wanted in (True, False)
        )
        return cls(
            [round(high - low, 3) for high, low in zip(random, ordinary, strict=True)]
        )

    def log_ratio(self, token: Column) -> Column:
        """The log-likelihood ratio of a whole string; positive if it looks random."""
        table = split(lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<double>"
        )
        return aggregate(
            _steps(token), lit(0.0), lambda total, step: total + table[step]
        )


def with_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    output: str = "spans",
    min_length: int = MIN_LENGTH,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Add the spans of secrets, by start and then as ``assign, access, hex, random``.

    Within a kind, matches are leftmost and never overlap. An ``assign`` span includes the name,
    and one whose value is too short is dropped without a second try. A ``random`` run is left
    out if all of it is an ``access`` or ``hex`` span.

    Null and empty texts have no spans, and a very long text is scanned to its end. Every row stays,
    repeated ones too, and an empty table stays empty. Nothing is shuffled, and a column named
    ``output`` is replaced.
    """
    body = sanitize_text(text)
    runs = find_matches(body, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    found = {
        "assign": F.filter(
            find_matches(body, _ASSIGNMENT),
            lambda hit: length(regexp_extract(hit.match, _ASSIGNMENT, 2)) >= 6,
        ),
        "access": find_matches(body, _ACCESS_KEY),
        "hex": find_matches(body, _HEXADECIMAL),
        "random": F.filter(
            runs,
            lambda run: ~run.match.rlike(f"^({_ACCESS_KEY}|{_HEXADECIMAL})$")
            & (model.log_ratio(run.match) >= min_ratio),
        ),
    }

    def sortable(rank: int, kind: str) -> Column:
        tags = lit(rank).alias("rank"), lit(kind).alias("kind")
        return transform(
            found[kind],
            lambda hit: struct(hit.start.alias("start"), *tags, hit.end.alias("end")),
        )

    ordered = sort_array(
        concat(*(sortable(rank, kind) for rank, kind in enumerate(found)))
    )
    fields = ("kind", "start", "end")
    spans = transform(
        ordered, lambda hit: struct(*(hit[name].alias(name) for name in fields))
    )
    return docs.withColumn(output, spans)


def _steps(token: Column) -> Column:
    """For each character, the number of the step that leads to it."""

    def states(string: Column) -> Column:
        characters = regexp_extract_all(string, lit("(?s)."), 0)
        return transform(
            characters, lambda character: position(character, lit(_ALPHABET))
        )

    shifted = left(concat(lit("^"), token), length(token))
    return zip_with(
        states(shifted), states(token), lambda old, new: old * _N_STATES + new
    )


def _log_probabilities(counts: Counter) -> list[float]:
    """log P(character | previous), interpolated with a chain over the families of characters."""
    between_families = Counter()
    for step, n in counts.items():
        between_families[
            _CHAR_CLASS_BY_STATE[step // _N_STATES],
            _CHAR_CLASS_BY_STATE[step % _N_STATES],
        ] += n

    logs = []
    for state, origin in enumerate(_CHAR_CLASS_BY_STATE):
        seen = [counts[state * _N_STATES + target] for target in range(_N_STATES)]
        coarse = [
            (between_families[origin, family] + 1) / len(family)
            for family in _CHAR_CLASS_BY_STATE
        ]
        n_seen, n_coarse = sum(seen), sum(coarse)
        for n, weight in zip(seen, coarse, strict=True):
            prior = weight / n_coarse
            observed = (n + prior) / (n_seen + 1)
            logs.append(math.log((1 - _SMOOTHING) * observed + _SMOOTHING * prior))
    return logs
