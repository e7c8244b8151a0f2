"""Shared building blocks: exact sums and size-checked broadcasts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Readings are summed as whole millionths in 64-bit integers: exact for values
# of up to six decimals, in any order of addition, and as fast as plain sums.
MILLIONTHS = 1_000_000

# Dimension tables (stations, region lists, targets) are broadcast only after
# their size has been checked against these bounds; larger ones are joined by
# shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Readings that one task groups. Each takes some 150 bytes in a hash table, and
# two of these tables are held at a time.
ROWS_PER_TASK = 500_000


def exact_sum(col: str | Column) -> Column:
    """Exact sum of a column with up to six decimals, as a decimal."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(F.round(c * MILLIONTHS).cast("long"))
    return total.cast("decimal(19,0)") * F.lit("0.000001").cast("decimal(6,6)")


def exact_mean(col: str | Column) -> Column:
    """Plain mean: exact decimal sum, as a double, over the count of values."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c).cast("double") / F.count(c)


def by_station_day(readings: DataFrame, n_rows: int = 0) -> DataFrame:
    """``readings`` with all rows of a station and date in one partition.

    Any grouping by station, date and more then needs no further shuffle. Rows
    keep their order on the way, and neighbouring rows of a readings table are
    much alike, so they take far less space than keys counted beforehand.

    For the same reason, partitions that Spark finds small can hold more rows
    than a task can group in memory. If ``n_rows`` tells how many rows there
    are, partitions get about ``ROWS_PER_TASK`` of them.
    """
    if n_rows <= ROWS_PER_TASK:
        return readings.repartition("station", "date")
    return readings.repartition(math.ceil(n_rows / ROWS_PER_TASK), "station", "date")


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df``, or ``None`` if unavailable.

    It can be far too low for compressed files and exploded rows, so it only
    decides how to measure, never whether to broadcast.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size))
    except Exception:
        return None


def is_small(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether the rows of ``df``, counted and measured, stay within both limits."""
    width = F.lit(8 * len(df.columns))
    for name, kind in df.dtypes:
        if kind == "string" or "<" in kind:
            width = width + F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return n <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hints a broadcast for ``df`` only when its size is measured to be small.

    Used for dimensions (stations, region members, targets, per-year
    extremes). One that may be costly to compute, such as an aggregate over a
    large table, is first materialised in the checkpoint folder, so nothing
    is computed twice. A dimension that turns out larger falls back to a
    shuffle join chosen by the planner.
    """
    size = estimated_bytes(df)
    if size is None or size > max_bytes:
        from stationkit.session import shared_dir

        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def order_report(df: DataFrame, by: list[str], ascending: list[bool] | bool = True) -> DataFrame:
    """Global sort on ``by``, with the remaining columns as tie-breakers."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    keys = [F.col(c).asc() if a else F.col(c).desc() for c, a in zip(by, ascending)]
    rest = [F.col(c).asc() for c in df.columns if c not in by]
    return df.orderBy(*keys, *rest)


def top_rows(
    df: DataFrame, by: list[str], ascending: list[bool] | bool, n: int
) -> DataFrame:
    """First ``n`` rows of :func:`order_report` (planned as a top-k)."""
    return order_report(df, by, ascending).limit(n)
