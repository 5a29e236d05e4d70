"""Tallies of neighbour votes that support partial aggregation and subtraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.correlation import ZERO_VARIANCE_WEIGHT

REQUEST_KEY = ["id", "element"]
TALLY_SCHEMA = "id long, element long, pull double, mass double, n_flat long, n_weighty long, n_voters long"

# Votes are also tracked as integer counts, so that subtracted votes cancel exactly.
_IS_FLAT_WEIGHT = f"weight = {ZERO_VARIANCE_WEIGHT}D"
_TALLY_TERMS = {
    "pull": "weight * deviation",
    "mass": f"if({_IS_FLAT_WEIGHT}, 0, n * abs(weight))",
    "n_flat": f"if({_IS_FLAT_WEIGHT}, n, 0)",
    "n_weighty": f"if({_IS_FLAT_WEIGHT} OR weight = 0, 0, n)",
    "n_voters": "n",
}

# SQL expression for a tally's weighted mean deviation; null if all weights are zero.
WEIGHTED_DEVIATION = (
    f"try_divide(pull, {ZERO_VARIANCE_WEIGHT}D * n_flat + if(n_weighty = 0, 0, mass))"
)


def votes_to_tallies(votes: DataFrame) -> DataFrame:
    """Convert each vote (``n`` neighbours of equal ``weight``, with summed ``deviation``) to a tally."""
    return votes.selectExpr(
        *REQUEST_KEY, *(f"{term} AS {name}" for name, term in _TALLY_TERMS.items())
    )


def sum_tallies(tallies: DataFrame, *group_cols: str) -> DataFrame:
    """Sum tallies by request key and any additional ``group_cols``."""
    return tallies.groupBy(*REQUEST_KEY, *group_cols).agg(
        *(F.sum(name).alias(name) for name in _TALLY_TERMS)
    )
