"""Emit a pair of sets from the overlap join once, regardless of how many frequent elements they share.

Each member row carries its set's frequent elements in a global order, split into those ``before``
it and those from it ``onward``. A pair counts all shared elements at its first match, and later
matches are filtered out inside the join. Elements before the first match are known not to be
shared, which may leave too few to reach the threshold (the positional filter of Xiao, Wang, Lin
and Yu, 2008).

To keep rows small, a large set is partitioned into *runs* by the low bits of its element hashes,
and each row carries only its own run. Finer runs nest in coarser ones, so a pair is emitted once
per run of its larger set. A rare element produces few matches and forms a run of its own.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, collect_list, expr, lit, row_number, struct

RUN_LENGTH = 128

_SHARED_ELEMENTS = "array_intersect(onward_1, onward_2)"
# SQL expression for the number of shared elements that a joined row accounts for.
N_SHARED = f"size({_SHARED_ELEMENTS})"
# Columns required from each side of the join to compute the count and the sums.
RUN_COLUMNS = ("onward", "values")


def build_run_filters(may_match: Callable[[str], str]) -> list[str]:
    """Return SQL predicates that keep the first match in each run if the sets can still qualify.

    Predicates are ordered cheapest first. ``may_match`` builds the condition from an upper bound
    on the overlap size.
    """

    def max_remaining_sql(n_excluded: str) -> str:
        """Bound the remaining overlap. Only the finer run, nested in the other, can exclude elements."""
        template = f"size_{{0}} - if(depth_{{0}} < depth_{{1}}, 0, {n_excluded})"
        return f"least({template.format(1, 2)}, {template.format(2, 1)})"

    n_compared = (
        "size(before_{0}) + size(onward_{0}) - if(cut_{0} > cut_{1}, withheld_{1}, 0)"
    )
    return [
        may_match(max_remaining_sql("size(before_{0})")),
        "NOT arrays_overlap(before_1, before_2)",
        may_match(f"({N_SHARED} + {max_remaining_sql(n_compared)})"),
    ]


def sum_over_shared_sql(term: str) -> str:
    """Return SQL that sums ``term``, over ``value_1`` and ``value_2``, across a row's shared elements."""
    values = (
        f"transform({_SHARED_ELEMENTS}, serial -> values_{side}[serial])"
        for side in (1, 2)
    )
    terms = f"zip_with({', '.join(values)}, (value_1, value_2) -> {term})"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def with_runs(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``before``, ``onward``, their ``values``, and the ``depth`` in bits of the set's runs."""
    depth = expr(
        f"greatest(0, int(ceil(log2((from_tier[0] - withheld) / {RUN_LENGTH}))))"
    )
    run_window = Window.partitionBy(
        *by, "id", expr("xxhash64(element) & (shiftleft(1L, depth) - 1)")
    )
    run_window = run_window.orderBy("tier", "serial")
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry = struct(
        "serial", "value" if "value" in members.columns else lit(0).alias("value")
    )

    frequent = members.filter("tier > 0").withColumn("depth", depth)
    frequent = frequent.withColumns(
        {
            "run": collect_list(entry).over(full_window),
            "place": row_number().over(run_window),
        }
    )
    rare = members.filter("tier = 0").fillna({"serial": 0}).withColumn("depth", lit(0))
    rare = rare.withColumns({"run": array(entry), "place": lit(1)})
    return frequent.unionByName(rare).selectExpr(
        *members.columns,
        "depth",
        "slice(run.serial, 1, place - 1) AS before",
        "slice(run.serial, place, size(run)) AS onward",
        "map_from_entries(run) AS values",
    )
