"""Naming tables for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(**tables: DataFrame) -> list[str]:
    """Registers each DataFrame as a session temporary view under its keyword.

    ``register_views(temperature_readings=df)`` makes ``df`` queryable as
    ``temperature_readings`` in ``spark.sql``. Returns the names registered.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
