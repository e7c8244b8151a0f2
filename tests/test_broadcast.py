"""Only tables whose measured size is small are broadcast."""

from pyspark.sql import functions as F

from stationkit.operators.common import broadcast_if_small


def _is_broadcast(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_small_tables_are_broadcast(spark):
    assert _is_broadcast(broadcast_if_small(spark.range(10)))
    assert _is_broadcast(broadcast_if_small(spark.range(0)))


def test_exploded_rows_are_counted(spark):
    rows = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(5000))).alias("n"))
    assert not _is_broadcast(broadcast_if_small(rows, max_rows=4000))


def test_compressed_text_counts_in_full(spark, tmp_path):
    path = str(tmp_path / "names")
    spark.range(2000).select(F.repeat(F.lit("x"), F.lit(1000)).alias("name")).write.parquet(path)
    names = spark.read.parquet(path)
    assert not _is_broadcast(broadcast_if_small(names, max_bytes=1_000_000))
    assert _is_broadcast(broadcast_if_small(names, max_bytes=3_000_000))
