"""Parsing delivered reading files into typed readings.

Delivered files are ``temperature-readings-NNNNNN.csv`` or
``precipitation-readings-NNNNNN.csv`` with lines
``station;date;time;value;quality``. Before validation a leading byte-order
mark (U+FEFF) and one trailing carriage return are removed, the line is split
on ``;`` and every field is trimmed of spaces.

A line is valid when it has exactly five fields and

- station is all ASCII digits,
- date is a real calendar date written ``YYYY-MM-DD``,
- time is ``HH:MM:SS`` with HH 00-24 and MM, SS 00-59,
- value is a decimal number with an optional sign and a point (not empty,
  not ``NA``, no decimal comma),
- quality is any text, empty meaning null.

Every other line (blank lines, headers, junk) is quarantined with its file,
line number and the first rule it breaks. Valid and quarantined lines
together are exactly the input lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = {"temperature": "temperature-", "precipitation": "precipitation-"}

STATION_PATTERN = r"^[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]$"
VALUE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def file_kind(file: Column) -> Column:
    """``temperature`` or ``precipitation`` from a file name, else null."""
    expr = None
    for kind, prefix in KINDS.items():
        cond = file.startswith(prefix)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def clean_line(line: Column) -> Column:
    """Drops a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, r"\A\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind``, typed reading columns and ``reason``.

    ``reason`` is null for a valid line. Pure column expressions, so parsing
    is one narrow map over the lines, with no shuffle.
    """
    fields = F.split(clean_line(F.col("line")), ";", -1)
    n = F.size(fields)

    def field(i: int) -> Column:
        return F.trim(F.try_element_at(fields, F.lit(i)))

    station_s, date_s, time_s, value_s, quality_s = (field(i) for i in range(1, 6))
    station = F.when(station_s.rlike(STATION_PATTERN), station_s.try_cast("bigint"))
    date = F.when(date_s.rlike(DATE_PATTERN), F.try_to_date(date_s, "yyyy-MM-dd"))
    time = F.when(time_s.rlike(TIME_PATTERN), time_s)
    value = F.when(value_s.rlike(VALUE_PATTERN), value_s.try_cast("double"))
    quality = F.when(quality_s != "", quality_s)
    kind = file_kind(F.col("file"))
    reason = (
        F.when(kind.isNull(), F.lit("unknown file kind"))
        .when(n != 5, F.concat(F.lit("expected 5 fields, found "), n.cast("string")))
        .when(station.isNull(), F.lit("station is not all digits"))
        .when(date.isNull(), F.lit("date is not a real YYYY-MM-DD date"))
        .when(time.isNull(), F.lit("time is not HH:MM:SS with hour 00-24"))
        .when(value.isNull(), F.lit("value is not a decimal number"))
    )
    return lines.select(
        kind.alias("kind"),
        "file",
        "line_no",
        "line",
        station.alias("station"),
        date.alias("date"),
        time.alias("time"),
        value.alias("value"),
        quality.alias("quality"),
        reason.alias("reason"),
    )


def valid_readings(parsed: DataFrame, kind: str | None = None) -> DataFrame:
    """Valid lines as ``file, line_no, station, date, time, value, quality``.

    With ``kind`` only that kind's files are kept; without it, a ``kind``
    column leads the result.
    """
    ok = parsed.where(F.col("reason").isNull())
    cols = ["file", "line_no", "station", "date", "time", "value", "quality"]
    if kind is None:
        return ok.select("kind", *cols)
    return ok.where(F.col("kind") == kind).select(*cols)


def quarantined_lines(parsed: DataFrame, kind: str | None = None) -> DataFrame:
    """Invalid lines as ``file, line_no, line, reason``."""
    bad = parsed.where(F.col("reason").isNotNull())
    if kind is not None:
        bad = bad.where(F.col("file").startswith(KINDS[kind]))
    return bad.select("file", "line_no", "line", "reason")


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind's files; the prefix test reaches the Parquet scan."""
    return lines.where(F.col("file").startswith(KINDS[kind]))
