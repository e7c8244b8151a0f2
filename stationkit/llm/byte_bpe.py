"""Byte-level BPE: whole texts to token ids and back.

Most texts are encoded where they lie. A text longer than ``CHUNK`` characters
would keep one task busy, so it is cut into overlapping chunks that are
pre-tokenised in parallel. Two neighbours may disagree where a chunk starts in
the middle of a pre-token, but from the first boundary they share they agree
for good: there the texts are stitched. The pieces between the stitches are
encoded in parallel and their ids joined in order. Decoding concatenates the
bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import fresh

#: How texts are cut before merging: contractions, then runs of letters,
#: digits or other characters with a space before them, then white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

CHUNK = 32_768
OVERLAP = 512
#: Chunks that leave a task together.
BATCH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def codec(ranks: dict[bytes, int], pattern: str = PATTERN):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def shared_starts(left: str, right: str, pattern: str) -> int | None:
    """Where to stitch: the offset in the overlap at which both chunks start a pre-token.

    ``right`` starts ``CHUNK`` characters after ``left``, which reaches into
    it; the offset counts from the start of ``right``. The character before a stitch is never
    white space, so what follows can't change how the left piece is cut. None
    if no such place exists.
    """
    import regex

    cut = regex.compile(pattern)
    ends = {m.end() - CHUNK for m in cut.finditer(left) if m.end() < len(left)}
    for m in cut.finditer(right[:OVERLAP]):
        if m.end() < min(OVERLAP, len(right)) and m.end() in ends and not right[m.end() - 1].isspace():
            return m.end()
    return None


def _chunks(texts: DataFrame) -> DataFrame:
    """``text_id, chunk, part``: each text cut once, every part reaching ``OVERLAP`` characters into the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, value in zip(*batch.columns):
                text = value.as_py()
                for first in range(0, len(text), CHUNK * BATCH):
                    starts = range(first, min(len(text), first + CHUNK * BATCH), CHUNK)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([text_id.as_py()] * len(starts), pa.binary()),
                            pa.array([i // CHUNK for i in starts], pa.int64()),
                            pa.array([text[i : i + CHUNK + OVERLAP] for i in starts], pa.string()),
                        ],
                        ["text_id", "chunk", "part"],
                    )

    return texts.select("text_id", "text").mapInArrow(cut, "text_id binary, chunk long, part string")


def _stitches(chunks: DataFrame, pattern: str) -> DataFrame:
    """``text_id, chunk, stitch``: how far behind each chunk's start its piece starts, null if no place was found.

    The first chunk has no row. The place is found from the part before, which reaches into the chunk.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [x.as_py() for x in batch.column("part")]
            found = [shared_starts(x, x[CHUNK:], pattern) for x in parts]
            following = [i.as_py() + 1 for i in batch.column("chunk")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id"), pa.array(following, pa.int64()), pa.array(found, pa.int64())],
                ["text_id", "chunk", "stitch"],
            )

    return chunks.where(F.char_length("part") > CHUNK).mapInArrow(find, "text_id binary, chunk long, stitch long")


def _encode(df: DataFrame, ranks, pattern: str, text: str, ids: str, form=None) -> DataFrame:
    """Replaces the last column, ``text``, by ``ids``, or by what ``form(codec, ids)`` makes of them."""
    shared = df.sparkSession.sparkContext.broadcast((ranks, pattern))
    kept = df.drop(text)
    kind, make = form or ("binary", lambda _, found: np.array(found, "<u4").tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = codec(*shared.value)
        for batch in batches:
            made = [make(enc, enc.encode_ordinary(t.as_py() or "")) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(made, ARROW[kind])], [*batch.schema.names[:-1], ids]
            )

    return df.mapInArrow(run, kept.withColumn(ids, F.lit(None).cast(kind)).schema)


DIGEST = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
ARROW = {
    "binary": pa.binary(),
    DIGEST: pa.struct(
        [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    ),
}


def _digest(enc, ids: list[int]) -> dict:
    return {
        "n_tokens": len(ids),
        "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
        "decoded_sha256": hashlib.sha256(enc.decode_bytes(ids)).hexdigest(),
    }


def _long_texts(texts: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """``text_id, ids`` of each distinct long text in ``texts`` (``text_id, text``)."""
    chunks = _chunks(texts).repartition("text_id", "chunk")
    in_text = Window.partitionBy("text_id").orderBy("chunk")
    # Chunks agree with the text's own boundaries only behind a stitch, so from
    # the first missing one on the text stays in one piece.
    sound = F.min(F.col("stitch").isNotNull()).over(in_text)
    starts = _stitches(chunks, pattern).withColumn("sound", sound).where("sound").drop("sound")
    ends = starts.select("text_id", (F.col("chunk") - 1).alias("chunk"), F.col("stitch").alias("reach"))
    last = starts.groupBy("text_id").agg(F.max("chunk").alias("last"))
    cut = (
        chunks.join(starts, ["text_id", "chunk"], "left").join(ends, ["text_id", "chunk"], "left").join(last, "text_id", "left")
        .select(
            "text_id",
            F.least("chunk", F.coalesce("last", F.lit(0))).alias("piece"),
            "chunk",
            F.expr(
                f"substring(part, int(coalesce(stitch, 0) + 1), int({CHUNK} + coalesce(reach, 0) - coalesce(stitch, 0)))"
            ).alias("part"),
        )
    )
    parts = F.sort_array(F.collect_list(F.struct("chunk", "part")))
    pieces = cut.groupBy("text_id", "piece").agg(F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("text"))
    encoded = _encode(pieces, ranks, pattern, "text", "ids")
    joined = F.sort_array(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"))))
    return encoded.groupBy("text_id").agg(
        F.unhex(F.array_join(F.transform(joined, lambda p: p["ids"]), "")).alias("ids")
    )


def encoded(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], ids: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """The columns ``keep`` of every row and the ids of its ``text``: little-endian unsigned 32-bit integers.

    A null text has no ids, as an empty one. Special strings are ordinary text.
    """
    return _either(docs, ranks, keep, ids, pattern, None)


def digests(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], name: str, pattern: str = PATTERN) -> DataFrame:
    """Encodes every ``text``, decodes the ids again and returns, as the struct
    ``name``, the number of ids and the SHA-256 of the ids and of the decoded bytes."""
    return _either(docs, ranks, keep, name, pattern, (DIGEST, _digest))


def _either(docs, ranks, keep, name, pattern, form) -> DataFrame:
    text = fresh(docs, "_text")
    rows = docs.select(*[docs[k] for k in keep], docs["text"].alias(text))
    is_long = F.coalesce(F.char_length(text) > CHUNK, F.lit(False))
    short = _encode(rows.where(~is_long), ranks, pattern, text, name, form)
    text_id = fresh(rows, "text_id")
    long_rows = rows.where(is_long).withColumn(text_id, F.unhex(F.sha2(text, 256)))
    texts = long_rows.select(F.col(text_id).alias("text_id"), F.col(text).alias("text")).groupBy("text_id").agg(
        F.first("text").alias("text")
    )
    ids = _long_texts(texts, ranks, pattern)
    if form:
        ids = _digested(ids, ranks, pattern, name)
    ids = ids.withColumnRenamed("text_id", text_id).withColumnRenamed("ids", name)
    return short.unionByName(long_rows.drop(text).join(ids, text_id).drop(text_id))


def _digested(ids: DataFrame, ranks, pattern: str, name: str) -> DataFrame:
    shared = ids.sparkSession.sparkContext.broadcast((ranks, pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = codec(*shared.value)
        for batch in batches:
            made = [_digest(enc, np.frombuffer(x.as_py(), "<u4").tolist()) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(made, ARROW[DIGEST])], ["text_id", name])

    return ids.mapInArrow(run, f"text_id binary, `{name}` {DIGEST}")


def decoded(ids: bytes, ranks_by_id: dict[int, bytes]) -> bytes:
    """The bytes that a sequence of ids stands for."""
    return b"".join(map(ranks_by_id.__getitem__, np.frombuffer(ids, "<u4").tolist()))
