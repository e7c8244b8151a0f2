"""Mixing sources to target weights by Poisson replication.

A source that should fill the share ``w`` of the corpus but holds the size
``s`` is repeated at the mean rate ``w * total / s``. Every document draws its
number of copies from a Poisson distribution with that mean, by inverting the
distribution at a number hashed from the document and a seed. No document
waits for another one, so the draw needs no ordering, no state and no second
try: a task that runs again makes the same copies. The copies are then
shuffled over the whole corpus.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import fresh, let, small_side, stored

#: Without explicit weights a source gets its share of the text to this power:
#: below 1, small sources gain and large ones lose.
SMOOTHING = 0.5

#: A mean above this is drawn as the sum of several smaller Poisson numbers.
PART_MEAN = 8.0
#: Terms of the distribution function for means up to PART_MEAN; beyond, less than 1e-16 is left.
TERMS = 48


def _distribution(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... of a Poisson distribution."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("cdf"))

    def add(acc, k):
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(acc["cdf"], F.element_at(acc["cdf"], -1) + p).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, add, lambda acc: acc["cdf"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``source, rate``: mean number of copies per document of each source.

    ``weights`` maps sources to any positive numbers; a source that isn't
    named gets 0 and disappears. The mixed corpus has the expected size of the
    given one. Null is a source of its own (weights can't name it). Size is
    characters of text.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.char_length(F.coalesce("text", F.lit(""))).cast("double")).alias("size")
    )
    sizes = stored(sizes, "source-sizes")
    if weights is None:
        weight = F.pow("size", F.lit(SMOOTHING))
    else:
        table = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else None
        weight = F.lit(0.0) if table is None else F.coalesce(F.try_element_at(table, F.coalesce("source", F.lit(""))), F.lit(0.0))
    weighted = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return weighted.join(F.broadcast(totals), F.lit(True), "left").select(
        "source",
        F.coalesce(
            F.when(
                F.col("size") > 0,
                F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")),
            ),
            F.lit(0.0),
        ).alias("rate"),
    )


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0, copy: str | None = None) -> DataFrame:
    """The copies of ``docs`` that the target weights ask for, in random order.

    Columns stay as they are; ``copy`` names an added column that numbers a
    document's copies from 1, with an underscore before it if the name is taken. Rows equal in ``doc_id`` and ``text`` draw the
    same number. Documents of a source without any text get no copies.
    """
    rate, number = fresh(docs, "_rate"), fresh(docs, "_copy")
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1))
    rates = stored(
        repetition_rates(docs, weights).select(
            F.struct(
                "source", parts.cast("int").alias("parts"), _distribution(F.col("rate") / parts).alias("cdf")
            ).alias(rate)
        ),
        "repetition-rates",
    )

    def uniform(part):
        return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"], F.lit(seed), part), 11) / F.lit(2.0**53)

    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col(rate)["parts"]),
        F.lit(0),
        lambda n, part: n + let(uniform(part), lambda u: F.size(F.filter(F.col(rate)["cdf"], lambda c: c <= u))),
    )
    copies = docs.join(small_side(rates), docs["source"].eqNullSafe(F.col(rate)["source"])).withColumn(number, drawn)
    copies = copies.where(F.col(number) > 0).withColumn(number, F.explode(F.sequence(F.lit(1), F.col(number))))
    place = F.xxhash64(docs["doc_id"], docs["text"], F.lit(~seed), F.col(number))
    shuffled = copies.drop(rate).repartition(place).sortWithinPartitions(place)
    return shuffled.withColumnRenamed(number, fresh(docs, copy)) if copy else shuffled.drop(number)
