"""Where results go: text reports and appendable tables.

A report is a new folder of semicolon-separated text part files, one line per
row and no header. Writing never overwrites: an existing folder fails the job
(``errorifexists``), so a report is never silently replaced. Rows are written
in report order: a globally sorted DataFrame is range-partitioned, so part
files read in name order give the sorted report without funnelling it
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationkit.session import output_path


def write_report(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a new ``;``-separated text folder at ``path``."""
    (
        df.write.mode("errorifexists")
        .option("sep", ";")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a report folder back with the report's schema."""
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_and_reload_report(
    spark: SparkSession, report: DataFrame, path: str, order: list
) -> DataFrame:
    """Writes ``report`` to a new folder and returns the rows as written.

    The result comes from the written files, so it shows exactly what a
    reader of the report sees; re-sorting the small result restores report
    order across part files.
    """
    write_report(report, path)
    return read_report(spark, path, report.schema).orderBy(*order)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a new table in the shared folder, and read from there.

    Later steps neither repeat the work nor depend on executors lost meanwhile.
    """
    path = output_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Appends rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)
