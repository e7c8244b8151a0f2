"""Exact Jaccard joins of documents on their word shingles.

Two documents link when their sets of shingles overlap enough. In any fixed
order of all shingles, linked sets then share one among their first few, the
prefix. Documents are joined on the prefixes of one order that puts shingles
shared by many documents last, so common passages make no candidates. A
candidate pair must also share prefix shingles under two other orders before
the whole sets are compared.

Each set also has a sketch of bits, which say whether an odd number of its shingles
falls on them. Sets differ in at least as many shingles as their sketches do in bits, so
most members of a large group of loosely similar texts never become pairs. All these
filters keep every link.

Documents with equal sets are one item throughout. Sets are compared by the
64-bit hashes of their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import small_side, stored
from stationkit.llm.linking import SMALL_ROWS, linked_groups

#: Texts are hashed this many bytes at a time.
RUN_BYTES = 1 << 20

#: A shingle in at least so many prefixes is frequent. The most frequent ones, at
#: most FREQUENT, are sent to all tasks; that order affects speed only.
COMMON = 8
FREQUENT = 2_000_000

#: 64-bit numbers in the sketch of a set.
SKETCH = 8

_U = np.uint64
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class WordHasher:
    """Hashes all words of a buffer at once, by differences of running sums."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, RUN_BYTES + 1)
            self.up = np.cumprod(np.concatenate([[_U(1)], np.full(size - 1, _BASE, np.uint64)]), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate([[_U(1)], np.full(size - 1, _INVERSE, np.uint64)]), dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first byte of each word in ``data``; texts begin at ``starts``."""
        n = len(data)
        self.powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[:n], dtype=np.uint64, out=sums[1:])
        word = np.zeros(n + 2, bool)
        word[1:-1] = ~_IS_SPACE[data]
        cut = np.zeros(n + 1, bool)
        cut[starts] = True
        first = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        last = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        return _mixed((sums[last] - sums[first]) * self.down[first]), first


def _folded(words: np.ndarray, k: int) -> np.ndarray:
    """Distinct hashes of the ``k``-word shingles, or of all words if there are fewer."""
    n = len(words)
    size = min(n, k)
    if not n:
        return words
    out = words[: n - size + 1] + _U(size)
    for j in range(1, size):
        out = _mixed(out * _U(_BASE) + words[j : n - size + 1 + j])
    return np.unique(out)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's set; empty for null and for texts without words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashed, i = WordHasher(), 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + RUN_BYTES, "right")) - 1)
        if offsets[j] - offsets[i] > RUN_BYTES:  # one long text: in runs that end between words
            words = []
            at, end = int(offsets[i]), int(offsets[j])
            while at < end:
                size = RUN_BYTES
                while at + size < end and not (gaps := np.flatnonzero(_IS_SPACE[data[at : at + size]])).size:
                    size *= 2
                stop = at + int(gaps[-1]) + 1 if at + size < end else end
                words.append(hashed(data[at:stop], np.zeros(1, int))[0])
                at = stop
            yield _folded(np.concatenate(words), k)
        else:
            starts = offsets[i : j + 1] - offsets[i]
            words, first = hashed(data[offsets[i] : offsets[j]], starts)
            for a, b in zip(*(np.searchsorted(first, s) for s in (starts[:-1], starts[1:]))):
                yield _folded(words[a:b], k)
        i = j


def _prefix(n: int, percent: int) -> int:
    """So many shingles of a set of ``n`` meet any set that links with it."""
    return n + (-percent * n // 100) + 1 if n else 0


def _map_sets(docs: DataFrame, k: int, row, schema: str) -> DataFrame:
    """``doc_id`` and what ``row(set)`` returns, for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(s, 1000) for s in range(0, batch.num_rows, 1000)):
                made = [row(s) for s in shingle_sets(part.column(1), k)]
                columns = [pa.array(c, t) for c, t in zip(zip(*made), types)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), *columns], names)

    names = ["doc_id", *(f.split()[0] for f in schema.split(", "))]
    kinds = {
        "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())
    }
    types = [kinds[f.split()[1]] for f in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {schema}")


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _U(32)).astype(np.uint32).view(np.int32)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of ``64 * SKETCH`` classes of hashes: whether it has an odd number of them."""
    odd = np.bincount((hashes % _U(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _frequent(docs: DataFrame, k: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted short hashes of frequent shingles, and the logarithm of each one's count.

    Counted are the shingles that could be in a prefix: the first of each set
    by hash, twice as many as the prefix has.
    """
    low = _map_sets(docs, k, lambda s: (_short(s[: 2 * _prefix(len(s), percent) + 8]),), "low array<int>")
    counts = low.select(F.explode("low").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    top = stored(counts.where(F.col("n") >= COMMON), "frequent-shingles")
    if top.count() > FREQUENT:
        top = top.orderBy(F.desc("n")).limit(FREQUENT)
    found = top.toPandas().sort_values("shingle")
    return found["shingle"].to_numpy(np.int32), np.log2(found["n"].to_numpy(float)).astype(np.uint8)


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Documents link when the Jaccard similarity of their ``k``-word shingles is
    at least ``percent``; a text with fewer words is one shingle, and one
    without words links with nothing. ``component_id`` is the smallest
    ``doc_id`` reachable by links. Rows that share a ``doc_id`` count as
    linked; those without one stay alone, with a null component.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_frequent(docs, k, percent))

    def order(s: np.ndarray) -> tuple:
        shingles, logs = common.value
        n = _prefix(len(s), percent)
        short = _short(s)
        rank = np.zeros(len(s), np.uint8)
        if len(shingles):
            at = np.minimum(np.searchsorted(shingles, short), len(shingles) - 1)
            rank = np.where(shingles[at] == short, logs[at], 0)
        first = lambda h: s[np.lexsort((h, rank))[:n]]
        others = [_short(_mixed(first(_mixed(s ^ _U(seed))))) for seed in (1, 2)]
        key = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
        return len(s), key, first(s).view(np.int64), *others, _sketch(s)

    sets = stored(
        _map_sets(
            docs, k, order,
            "n long, set_key binary, prefix array<long>, second array<int>, third array<int>, sketch array<long>",
        ),
        "prefixes",
    )
    same = stored(
        sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("id")),
        "equal-sets",
    )
    ids = small_side(same.select("id").distinct(), SMALL_ROWS)
    items = sets.join(ids, sets["doc_id"] == ids["id"], "left_semi").where("set_key is not null")
    postings = items.select(
        F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("at", "key")
    ).select("key", "id", F.struct("at", "n").alias("about"))

    def alike(a: Column, b: Column) -> Column:
        """Whether the sketches differ in no more bits than linked sets may in shingles."""
        bits = sum((F.bit_count(F.get(a["sketch"], i).bitwiseXOR(F.get(b["sketch"], i))) for i in range(SKETCH)), F.lit(0))
        return bits * (100 + percent) <= (100 - percent) * (a["n"] + b["n"])

    def near(a: Column, b: Column) -> Column:
        # Before the first shared shingle nothing is shared: what is left must suffice.
        left = F.least(a["n"] - a["at"], b["n"] - b["at"])
        return left * (100 + percent) >= percent * (a["n"] + b["n"])

    def sketched(postings: DataFrame) -> DataFrame:
        sketches = items.select(F.col("doc_id").alias("id"), "sketch")
        about = F.struct("about.at", "about.n", "sketch").alias("about")
        return postings.join(sketches, "id").select(*(about if c == "about" else c for c in postings.columns))

    def test(pairs: DataFrame) -> DataFrame:
        side = lambda x: items.select(F.col("doc_id").alias(x), F.struct("n", "second", "third", "sketch").alias(f"set_{x}"))
        a, b = F.col("set_a"), F.col("set_b")
        filtered = stored(
            pairs.join(side("a"), "a").join(side("b"), "b").where(alike(a, b))
            .where(F.arrays_overlap(a["second"], b["second"]) & F.arrays_overlap(a["third"], b["third"]))
            .select("a", "b").distinct(),
            "candidates",
        )
        return _linked(docs, filtered, k, percent)

    groups = linked_groups(postings, near, test, sketched, lambda a, b: near(a, b) & alike(a, b))
    by_set = same.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    alone = F.coalesce("component_id", "doc_id").alias("component_id")
    return sets.select("doc_id", "n", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), alone).alias("component_id")
    )


def _linked(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets overlap enough.

    Sets are large. The document of a pair that is in fewer pairs sends its set
    to the other one, so most sets travel once however large a group is.
    """
    counts = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "candidate-ids")
    rank = lambda x: small_side(counts.select(F.col("id").alias(x), F.struct("n", "id").alias(f"rank_{x}")), SMALL_ROWS)
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    ends = stored(
        ranked.select(F.least("rank_a", "rank_b")["id"].alias("a"), F.greatest("rank_a", "rank_b")["id"].alias("b")),
        "candidate-ends",
    )

    def side(x: str) -> DataFrame:
        ids = small_side(ends.select(F.col(x).alias("id")).distinct(), SMALL_ROWS)
        wanted = docs.join(ids, docs["doc_id"] == ids["id"], "left_semi")
        sets = _map_sets(wanted, k, lambda s: (s.tobytes(),), "shingles binary")
        return sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    joined = side("a").join(small_side(ends, SMALL_ROWS), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return joined.mapInArrow(verify, "a long, b long")


def one_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Rows without a ``doc_id`` stay. Columns stay as they are.
    """
    groups = near_duplicate_groups(docs, k, percent)
    others = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("id")).distinct(), "duplicates")
    others = small_side(others, SMALL_ROWS)
    return docs.join(others, docs["doc_id"] == others["id"], "left_anti")
