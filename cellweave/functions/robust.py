"""Median and median absolute deviation (MAD) of a short array of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array (mean of the middle two if even), or null if empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def sorted_abs_deviations(values: Column, centre: Column) -> Column:
    """Return absolute deviations from ``centre`` in ascending order. Their median is the MAD."""
    return F.sort_array(F.transform(values, lambda value: F.abs(value - centre)))
