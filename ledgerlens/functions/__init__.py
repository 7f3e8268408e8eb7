"""Column helpers shared by the operators."""

from ledgerlens.functions.rounding import half_even, money_to_double
from ledgerlens.functions.ranking import (
    cumulative_before,
    exact_quantiles,
    min_rank,
    row_number_by,
    value_counts_with_position,
)
from ledgerlens.functions.binning import equal_width_bins

__all__ = [
    "half_even",
    "money_to_double",
    "cumulative_before",
    "exact_quantiles",
    "min_rank",
    "row_number_by",
    "value_counts_with_position",
    "equal_width_bins",
]
