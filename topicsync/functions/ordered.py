"""Running aggregates within very large groups.

A window partitioned by a key sends all rows of that key to one task. When one
key (or one Kafka partition) holds a large share of all rows, that task holds
it too. ``running_max`` and ``running_min`` compute the same result in two levels: rows are cut
into slices along the order (for instance by minute, or by a range of
offsets), each slice is reduced to its maximum, a small window over those
maxima gives what every slice inherits from the slices before it, and a window
over (group, slice) finishes the job. No task sees more than one slice of one
group, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, by: list[str], order: list[str | Column], value: str,
                slice_col: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``by`` group
    that come before this row in ``order`` (and the row itself if
    ``inclusive``). NULL values are ignored.

    ``slice_col`` must not decrease along ``order`` within a group; rows with
    equal slice values are ordered by ``order`` inside one task.
    """
    return _running(df, by, order, value, slice_col, out, inclusive, F.max, F.greatest)


def running_min(df: DataFrame, by: list[str], order: list[str | Column], value: str,
                slice_col: str, out: str, inclusive: bool = True) -> DataFrame:
    """As ``running_max``, for the smallest ``value``."""
    return _running(df, by, order, value, slice_col, out, inclusive, F.min, F.least)


def _running(df, by, order, value, slice_col, out, inclusive, pick, pick_of_two) -> DataFrame:
    picked = df.groupBy(*by, slice_col).agg(pick(value).alias("_slice_pick"))
    before = Window.partitionBy(*by).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = picked.select(*by, slice_col, pick("_slice_pick").over(before).alias("_carry"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*by, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = df.withColumn("_within", pick(value).over(inside))
    joined = within.join(carry, [*by, slice_col], "left")
    return joined.withColumn(out, pick_of_two("_within", "_carry")).drop("_within", "_carry")
