"""Exact top-k search by inner product over a bit-sliced index.

Vectors are turned into integers and indexed in blocks. For each dimension a
block keeps the leading bits of its values as bitmaps, one bit a row. A query
adds the bitmaps that its own bits select, with carries, which gives every
row's rough score as bitmaps too. The k-th best rough score is found from the
most significant bitmap downward. Rows that rounding could still lift into the
first k are at the boundary: their exact scores decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import stored

BLOCK_ROWS = 16_384
#: Leading bits that a bitmap index keeps of each value.
SLICES = 5
#: Queries are sent to the blocks this many at a time.
QUERY_ROWS = 50_000
SCALE = 256


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: components as ``floor(256 * x)``. Vectors that are null,
    or hold null, infinite or NaN components, are left out."""
    x = F.col("embedding")
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    whole = x.isNotNull() & ~F.exists(x, bad)
    to_int = lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double")).cast("long")
    return vectors.where(whole).select("vec_id", F.transform(x, to_int).alias("v"))


def _add(levels: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sums bitmaps: ``levels[i]`` holds those worth 2**i. Returns the sum's bitmaps, lowest first."""
    out, i = [], 0
    while levels:
        bits = levels.pop(i, None)
        carries = []
        while bits is not None and len(bits) > 1:
            n = len(bits) // 3
            if n:
                a, b, c = bits[:n], bits[n : 2 * n], bits[2 * n : 3 * n]
                odd = a ^ b
                carries.append((a & b) | (odd & c))
                bits = np.concatenate([odd ^ c, bits[3 * n :]])
            else:
                carries.append((bits[0] & bits[1])[None])
                bits = (bits[0] ^ bits[1])[None]
        if carries:
            up = levels.get(i + 1)
            levels[i + 1] = np.concatenate(carries if up is None else [up, *carries])
        out.append(None if bits is None else bits[0])
        i += 1
    return out


class Block:
    """A block of vectors of one length, with its bitmaps."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(axis=0)
        widest = int((values.max(axis=0) - self.low).max())
        self.shift = max(0, widest.bit_length() - SLICES)
        rough = (values - self.low) >> self.shift
        self.top = (1 << SLICES) - 1
        pad = -len(ids) % 64
        bits = [np.packbits(np.pad((rough >> b & 1).astype(bool), ((0, pad), (0, 0))), axis=0) for b in range(SLICES)]
        self.slices = np.ascontiguousarray(np.stack(bits).transpose(2, 0, 1)).view(np.uint64)  # dimension, bit, rows
        self.all = np.packbits(np.arange(len(ids) + pad) < len(ids)).view(np.uint64)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, but for those with the id ``own``."""
        others = self.all
        if len(mine := np.flatnonzero(self.ids == own)):
            flags = np.unpackbits(self.all.view(np.uint8))
            flags[mine] = 0
            others = np.packbits(flags).view(np.uint64)
        sums, weight = self.rough_scores(query)
        # A row's exact score exceeds its rough one by less than this many rough units.
        slack = int(weight.sum()) if self.shift else 0
        rows = self.at_least(sums, self.kth(sums, others, k) - slack, others)
        scores = self.values[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]

    def rough_scores(self, query: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The sum over dimensions of |weight| times the value's leading bits, counted
        from the other end where the weight is negative."""
        weight = np.abs(query)
        turned = self.slices ^ np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))[:, None, None]
        levels: dict[int, list[np.ndarray]] = {}
        for j in range(int(weight.max(initial=0)).bit_length()):
            chosen = turned[(weight >> j & 1).astype(bool)]
            for b in range(SLICES):
                if len(chosen):
                    levels.setdefault(j + b, []).append(chosen[:, b])
        return _add({i: np.concatenate(x) for i, x in levels.items()}), weight

    @staticmethod
    def kth(sums: list[np.ndarray], rows: np.ndarray, k: int) -> int:
        """The k-th largest sum among ``rows``, decided from the highest bitmap down."""
        value, above, tied = 0, 0, rows
        for i in range(len(sums) - 1, -1, -1):
            if sums[i] is None:
                continue
            ones = tied & sums[i]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                tied, value = ones, value | 1 << i
            else:
                tied, above = tied & ~sums[i], above + n
        return value

    @staticmethod
    def at_least(sums: list[np.ndarray], least: int, rows: np.ndarray) -> np.ndarray:
        """Numbers of the ``rows`` whose sum is ``least`` or more."""
        if least > 0:
            more, equal = np.zeros_like(rows), rows
            for i in range(len(sums) - 1, -1, -1):
                bits = np.zeros_like(rows) if sums[i] is None else sums[i]
                if least >> i & 1:
                    equal = equal & bits
                else:
                    more, equal = more | (equal & bits), equal & ~bits
            rows = more | equal
        return np.flatnonzero(np.unpackbits(rows.view(np.uint8)))


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and values of a batch, one pair for each length of vector."""
    ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    ends = lists.offsets.to_numpy()
    flat, sizes = lists.values.to_numpy(zero_copy_only=False), np.diff(ends)
    for n in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == n)
        yield ids[at], flat[ends[at][:, None] + np.arange(n)]


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold ``vec_id`` and ``v`` from :func:`quantised`. Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller ``vec_id``, and a query never
    finds rows with its own id. Only vectors of the query's length are compared.
    Scores are exact while they fit 64 bits.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "search-vectors")
    queries = stored(queries, "search-queries")
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    parts = -(-queries.count() // QUERY_ROWS) or 1
    spread = vectors.where("vec_id is not null").repartition(blocks, "vec_id")
    found = None
    for part in range(parts):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).where("vec_id is not null")
        sent = spark.sparkContext.broadcast(mine.toArrow().combine_chunks())
        rows = spread.mapInArrow(_scorer(sent, k), "query_id long, vec_id long, score long")
        found = rows if found is None else found.unionByName(rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _scorer(queries, k: int):
    """The best ``k`` rows of each block for every query."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def built(n: int) -> Block:
            ids, values = zip(*waiting.pop(n))
            return Block(np.concatenate(ids), np.concatenate(values))

        for batch in batches:
            for ids, values in _vectors(batch):
                n = values.shape[1]
                waiting.setdefault(n, []).append((ids, values))
                if sum(len(i) for i, _ in waiting[n]) >= BLOCK_ROWS:
                    yield built(n)
        for n in list(waiting):
            yield built(n)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [g for b in queries.value.to_batches() for g in _vectors(b)]
        for block in blocks(batches):
            for ids, values in asked:
                if values.shape[1] != block.values.shape[1]:
                    continue
                hits = [(q, *block.best(q, v, k)) for q, v in zip(ids, values)]
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat([h[0] for h in hits], [len(h[1]) for h in hits])),
                            pa.array(np.concatenate([h[1] for h in hits])),
                            pa.array(np.concatenate([h[2] for h in hits])),
                        ],
                        ["query_id", "vec_id", "score"],
                    )

    return score
