"""Helpers that the corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import output_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: A side table is broadcast only when it was counted and has at most so many rows.
BROADCAST_ROWS = 200_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table ``<data_dir>/<table>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in the shared checkpoint folder.

    Later steps read the files, so they neither repeat the work nor depend on
    executors that may be lost meanwhile.
    """
    path = output_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count proves it small, else as it is.

    ``df`` should be a stored table, so that counting is cheap and the join
    reads the rows that were counted.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def fresh(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
