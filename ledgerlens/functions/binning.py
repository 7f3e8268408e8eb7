"""Equal-width binning over min and max, with the maximum in the last bin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_edge(lo: Column, width: Column, i: Column | int) -> Column:
    """Left edge of 1-based bin ``i``: ``lo + (i - 1) * width``."""
    i_col = F.lit(i) if isinstance(i, int) else i
    return lo + (i_col - 1) * width


def equal_width_bins(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal widths from ``lo`` to ``hi``.

    Bin ``i`` covers ``[lo + (i-1) w, lo + i w)`` with ``w = (hi - lo) / bins``;
    the last bin also holds ``hi``. The first guess from the division is
    corrected against the edges themselves, so a value that lands on an edge
    after floating-point error still goes to the bin the edges define.
    Callers widen a constant column (``lo == hi``) before calling.
    """
    w = (hi - lo) / F.lit(bins)
    guess = F.least(F.greatest(F.floor((value - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    down = F.when((guess > 1) & (value < bin_edge(lo, w, guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (value >= bin_edge(lo, w, down + 1)), down + 1).otherwise(down)
    return up
