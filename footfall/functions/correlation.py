"""SQL for the Pearson weight of two rating vectors, using sums that allow partial aggregation."""

# Fallback neighbour weight when the correlation is undefined because one side has zero variance.
ZERO_VARIANCE_WEIGHT = 0.1

# Expressions to sum over the co-rated entries, whose ratings are ``value_1`` and ``value_2``.
MOMENTS = {
    "sum_1": "value_1",
    "sum_2": "value_2",
    "squares_1": "value_1 * value_1",
    "squares_2": "value_2 * value_2",
    "products": "value_1 * value_2",
}

# Whole- and half-star ratings sum exactly. For other ratings, a difference of sums within this
# relative tolerance is treated as floating-point error.
VARIANCE_TOLERANCE = 1e-12

_VARIANCE_1 = "(common * squares_1 - sum_1 * sum_1)"
_VARIANCE_2 = "(common * squares_2 - sum_2 * sum_2)"
_COVARIANCE = "(common * products - sum_1 * sum_2)"

# Requires the MOMENTS columns and ``common``, the number of co-rated entries.
PEARSON_WEIGHT = f"""
    CASE
        WHEN {_VARIANCE_1} <= {VARIANCE_TOLERANCE} * common * squares_1
          OR {_VARIANCE_2} <= {VARIANCE_TOLERANCE} * common * squares_2 THEN {ZERO_VARIANCE_WEIGHT}D
        WHEN abs({_COVARIANCE}) <= {VARIANCE_TOLERANCE} * sqrt(common * squares_1 * squares_2) THEN 0D
        ELSE {_COVARIANCE} / sqrt({_VARIANCE_1} * {_VARIANCE_2})
    END
"""
