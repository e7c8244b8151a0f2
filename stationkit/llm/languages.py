"""Language identification with one bit-sliced Bloom filter for all languages.

The model is a table of bit masks, one bit for each language. An n-gram of
characters is looked up in two places; the languages whose bit is set in both
contain it, so one look answers for every language at once. The language that
contains most n-grams of a text wins, after each count is corrected for the false
positives that the fill of its filter makes likely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import stored

#: Lengths of n-grams, white space at the ends of a word included.
SIZES = (2, 3, 4, 5)
#: Bits of each language's filter, a power of two.
FILTER_BITS = 1 << 21
#: A language learns from so many documents, about; all of them if it has fewer.
SAMPLE_DOCS = 20_000
#: A filter takes so many n-grams of its language, the most frequent ones, ...
LEARNED_GRAMS = 50_000
#: ... which occur so often in the sample, and no more than so many times as often in another language.
LEAST_COUNT = 3
RATIO = 3.0
#: Characters that are looked up at a time.
RUN_CHARS = 1 << 18

UNKNOWN = "und"

_U = np.uint64
_GAPS = re.compile(r"[\W\d_]+")


class Model(NamedTuple):
    """``languages``, the most frequent first, and ``table``, whose row for each place holds a bit for each."""

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces that end between words."""
    at = 0
    while len(text) - at > RUN_CHARS:
        gap = _GAPS.search(text, at + RUN_CHARS)
        stop = gap.end() if gap else len(text)
        yield text[at:stop]
        at = stop
    yield text[at:]


def grams(piece: str) -> np.ndarray:
    """A 64-bit hash for each n-gram of letters; none if there are no letters."""
    words = _GAPS.sub(" ", piece.lower()).strip()
    if not words:
        return np.zeros(0, _U)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(_U)
    gap = codes == 32
    found, sums, whole = [], codes, np.ones(len(codes), bool)
    for n in range(2, SIZES[-1] + 1):
        sums = (sums[:-1] ^ (sums[:-1] >> _U(29))) * _U(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n > 2:
            whole = whole[: len(sums)] & ~gap[n - 2 : n - 2 + len(sums)]
        if n in SIZES:
            found.append(sums[whole[: len(sums)]])
    x = np.concatenate(found)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(31))


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return hashes & _U(bits - 1), (hashes >> _U(32)) & _U(bits - 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n``: how often each n-gram occurs in a language's texts, counted run by run."""

    def counts(by_lang: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, found in by_lang.items():
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(hashes.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
            )

    for batch in batches:
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0
        for lang, text in zip(*batch.columns):
            for piece in _pieces(text.as_py()):
                waiting.setdefault(lang.as_py(), []).append(grams(piece))
                size += len(piece)
                if size >= RUN_CHARS:
                    yield from counts(waiting)
                    waiting, size = {}, 0
        yield from counts(waiting)


def learned(docs: DataFrame) -> Model:
    """A model from the ``text`` and ``lang`` of ``docs``; rows without one of them teach nothing.

    The sample depends on the hashes of the texts alone.
    """
    docs = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not names:
        return Model([], np.zeros((FILTER_BITS, 1), np.uint8), np.zeros(8))
    share = F.create_map(*(F.lit(x) for name in names for x in (name, SAMPLE_DOCS / sizes[name])))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = docs.where(chance < F.get(F.map_values(F.map_filter(share, lambda k, _: k == F.col("lang"))), F.lit(0)))
    counts = sample.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language-grams")
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = F.create_map(*(F.lit(x) for name in totals for x in (name, float(totals[name])))) if totals else None
    if total is None:
        return Model(names, np.zeros((FILTER_BITS, -(-len(names) // 8)), np.uint8), np.zeros(len(names)))

    rated = counts.withColumn("rate", F.col("n") / total[F.col("lang")])
    highest = rated.groupBy("gram").agg(F.max("rate").alias("highest"))
    own = rated.where(F.col("n") >= LEAST_COUNT).join(highest, "gram").where(F.col("rate") * RATIO >= F.col("highest"))
    order = Window.partitionBy("lang").orderBy(F.desc("rate"), "gram")
    top = own.withColumn("at", F.row_number().over(order)).where(F.col("at") <= LEARNED_GRAMS)
    found = top.select("lang", "gram").toPandas()

    table = np.zeros((FILTER_BITS, -(-len(names) // 8)), np.uint8)
    for i, name in enumerate(names):
        for places in _places(found["gram"][found["lang"] == name].to_numpy(np.int64).view(_U), FILTER_BITS):
            table[places, i // 8] |= np.uint8(128 >> i % 8)
    fill = np.unpackbits(table, axis=1).mean(axis=0)[: len(names)]
    return Model(names, table, fill**2)


def identified(text: str | None, model: Model) -> tuple[str, float]:
    """The language of a text, and the share of its n-grams that the language contains."""
    hits, n = np.zeros(len(model.languages)), 0
    for piece in _pieces(text or ""):
        hashes = grams(piece)
        first, second = _places(hashes, len(model.table))
        both = model.table[first] & model.table[second]
        for at in range(both.shape[1]):
            counts = np.bincount(both[:, at], minlength=256) @ _BITS
            part = hits[8 * at : 8 * at + 8]
            part += counts[: len(part)]
        n += len(hashes)
    if not n or not model.languages:
        return UNKNOWN, 0.0
    share = (hits / n - model.false_positives) / (1 - model.false_positives)
    best = int(share.argmax()) if share.max() > 0 else 0
    return model.languages[best], float(min(1.0, max(0.0, share[best])))


#: The bits of every byte, the highest first, as a mask keeps its languages.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def with_language(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, from ``text`` alone.

    Texts that are null or have no letters get ``und`` and 0. Texts with no known
    n-gram get the language with most documents.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*keep, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identified(t.as_py(), sent.value) for t in batch.column(len(keep))]
            names, scores = zip(*found) if found else ((), ())
            columns = [*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score"])

    schema = kept.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from training, by the CRC of its id."""
    return F.crc32(doc_id.cast("string")) % parts == part
