"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantize(c: Column, digits: int = 12) -> Column:
    """Round half to even, as a ``%.12f`` insert does.

    Widened float32 values hit exact ties often; half-up rounding would
    move them.
    """
    return F.bround(c, digits)
