"""An order of points in which neighbours on the map are mostly neighbours in the order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How far a 16-bit number is spread at each step, and the bits that then hold it.
_SPREAD = [(8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)]


def _every_other_bit(value: Column, low: float, span: float) -> Column:
    """``value`` as one of 65,536 steps from ``low``, its bits moved to the even places."""
    step = F.floor((value - low) / span * 65_536).cast("long")
    step = F.greatest(F.lit(0), F.least(F.lit(65_535), step)).cast("long")
    for shift, mask in _SPREAD:
        step = step.bitwiseOR(F.shiftleft(step, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return step


def place_order(latitude: Column, longitude: Column) -> Column:
    """The place of a point on a Z-order curve over the Earth; null for a null coordinate.

    Rows sorted by it lie in small boxes: a Parquet row group then covers little of
    the map, and a filter on a latitude and longitude range skips most of them.
    """
    return _every_other_bit(longitude, -180.0, 360.0).bitwiseOR(F.shiftleft(_every_other_bit(latitude, -90.0, 180.0), 1))
