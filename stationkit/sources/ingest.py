"""The lasting tables of delivered readings: valid rows and quarantined lines.

Parsed lines are written once, partitioned by ``outcome`` and ``kind``: below
``outcome=valid`` lie the temperature and precipitation readings tables, below
``outcome=quarantine`` the rejected lines with their reason. One write means the
delivered lines are read and parsed once, however large they are.

Every row keeps its file and line number. A line that the tables already hold is
not added again, so a load can be repeated, or finished after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit import schemas
from stationkit.operators.common import broadcast_if_small
from stationkit.session import folder_tag, path_kind, state_path

READING_FIELDS = ["station", "date", "time", "value", "quality"]

LANDED = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *schemas.READINGS.fields,
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def landed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines in landing layout; the raw line is kept only when rejected."""
    bad = F.col("reason").isNotNull()
    return parsed.select(
        "kind",
        "file",
        "line_no",
        *READING_FIELDS,
        F.when(bad, F.col("line")).alias("line"),
        "reason",
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")).alias("outcome"),
    )


def write_landed(parsed: DataFrame, path: str, mode: str = "append") -> None:
    landed_rows(parsed).write.mode(mode).partitionBy("outcome", "kind").parquet(path)


def delivered_readings_path(spark: SparkSession, data_dir: str) -> str:
    """Where the tables of readings delivered to ``data_dir`` lie, run after run."""
    return state_path(spark, "tables", f"delivered-readings-{folder_tag(data_dir)}")


def append_new_lines(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Adds the lines of ``parsed`` that the tables at ``path`` don't hold yet.

    Only lines of the delivered files are compared, so a new delivery costs the
    same however much history there is.
    """
    if path_kind(spark, path) is not None:
        files = parsed.select("file").distinct()
        held = _landed(spark, path).select("file", "line_no").join(broadcast_if_small(files), "file", "left_semi")
        parsed = parsed.join(held, ["file", "line_no"], "left_anti")
    write_landed(parsed, path)


def _landed(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*LANDED.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def read_valid(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """The typed readings below ``path``, of one kind if given; none if no line was valid."""
    valid = _landed(spark, path).where(F.col("outcome") == "valid")
    valid = valid if kind is None else valid.where(F.col("kind") == kind)
    return valid.select("kind", "file", "line_no", *READING_FIELDS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines below ``path``: ``file, line_no, line, reason``."""
    return _landed(spark, path).where(F.col("outcome") == "quarantine").select("file", "line_no", "line", "reason")


def ingest_parsed(spark: SparkSession, parsed: DataFrame, kind: str, path: str) -> DataFrame:
    """Adds the new lines of ``parsed`` to the tables at ``path`` and returns that kind's readings.

    Lines of other kinds' files are rejected with their reason, so valid and
    quarantined lines together are all input lines.
    """
    other = F.col("reason").isNull() & (F.col("kind") != F.lit(kind))
    reason = F.when(other, F.lit(f"not a {kind} file")).otherwise(F.col("reason"))
    append_new_lines(spark, parsed.withColumn("reason", reason), path)
    return read_valid(spark, path, kind).drop("kind")
