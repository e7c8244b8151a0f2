"""Counting the tokens of every text, without shuffling any of its pieces.

A byte-level BPE tokenizer first cuts a text into pre-tokens and never merges
across them, so the length of a text is a sum over pieces that repeat all the
time. Counting looks each piece up in two tiers:

1. a compact table of the corpus's most frequent pieces and their lengths,
   made once and broadcast (``TABLE_SIZE`` entries at most);
2. a cache in each Python worker for everything else, filled by the tokenizer
   itself.

A piece is a word with the single space before it. The pre-tokenizer always
cuts there, so a piece holds whole pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import fresh

TABLE_SIZE = 50_000
#: Pieces that a task reports for the table, and the longest one worth a place in it.
TASK_PIECES = 20_000
TABLE_PIECE_CHARS = 40
#: A worker's cache starts anew beyond so many pieces; longer pieces aren't kept.
CACHE_SIZE = 1_000_000
CACHE_PIECE_CHARS = 200

#: A single space between two other characters: a cut that any white space around leaves alone.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class IrregularSpace(ValueError):
    """White space meets white space, so single spaces aren't safe cuts."""


class PieceLengths:
    """Token counts of pieces: the frequent ones, and those met since."""

    def __init__(self, tokenizer, frequent: dict[str, int], prefix: str):
        self.tokenizer, self.prefix, self.frequent, self.known = tokenizer, prefix, frequent, dict(frequent)

    def total(self, pieces: list[str]) -> int:
        """Tokens of all ``pieces``; unknown ones are encoded together first."""
        new = list(set(pieces).difference(self.known))
        if any(not p or p[0].isspace() or p[-1].isspace() for p in new):
            raise IrregularSpace
        if len(self.known) + len(new) > CACHE_SIZE:
            self.known = dict(self.frequent)
            new = list(set(pieces).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        n = sum(map(self.known.__getitem__, pieces))
        for p in new:
            if len(p) > CACHE_PIECE_CHARS:
                del self.known[p]
        return n

    def encode(self, pieces: list[str]) -> list[int]:
        texts = [self.prefix + p for p in pieces]
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class TokenCounter:
    """Counts a text's tokens as the tokenizer of ``definition`` (its JSON) gives them."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.first = PieceLengths(tokenizer, {}, "")
        self.later = PieceLengths(tokenizer, frequent, " ")
        [self.line_end] = self.first.encode(["\n"])

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        first, later = [], []
        for line in text.split("\n"):
            start, *rest = line.split(" ")
            first.append(start)
            later += rest
        try:
            return self.first.total(first) + self.later.total(later) + self.line_end * (len(first) - 1)
        except IrregularSpace:
            # Runs of white space belong together: cut at lone spaces only.
            start, *rest = LONE_SPACE.split(text)
            return sum(self.first.encode([start])) + sum(self.later.encode(rest))


def _cuts_at_spaces(definition: str) -> bool:
    """Whether the tokenizer cuts texts the way that pieces rely on."""
    d = json.loads(definition)
    before = d.get("pre_tokenizer") or {}
    return (
        d.get("normalizer") is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not any(
            re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in d.get("added_tokens", [])
        )
    )


def frequent_pieces(texts: DataFrame, text: str) -> list[str]:
    """The most frequent words of all texts, at most ``TABLE_SIZE``.

    Each task counts its own words and reports its most frequent ones, so a
    few rows per task are shuffled. The choice affects speed only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch.column(0):
                seen.update((t.as_py() or "").split())
            if len(seen) > CACHE_SIZE:
                seen = Counter(dict(seen.most_common(CACHE_SIZE // 4)))
        top = [(w, n) for w, n in seen.most_common(TASK_PIECES) if n > 1 and len(w) <= TABLE_PIECE_CHARS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"]
        )

    counted = texts.select(text).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(TABLE_SIZE)
    return [r.word for r in top.collect()]


def with_token_counts(docs: DataFrame, tokenizer_file: str, keep: list[str], name: str = "n_tokens") -> DataFrame:
    """The columns ``keep`` of every row, and the number of tokens of its ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with a byte-level BPE
    model; the session's driver reads it. Special strings inside texts count
    as the tokenizer's default has it; none are added. Null counts 0.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    if not _cuts_at_spaces(definition):
        raise ValueError(f"{tokenizer_file}: only byte-level BPE without a normalizer can be counted by pieces")
    text = fresh(docs, "_text")
    source = docs.select(*[docs[k] for k in keep], docs["text"].alias(text))
    frequent = frequent_pieces(source, text)
    table = dict(zip(frequent, TokenCounter(definition, {}).later.encode(frequent)))
    shared = source.sparkSession.sparkContext.broadcast((definition, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            n = [counter(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n, pa.int64())], [*batch.schema.names[:-1], name]
            )

    kept = source.drop(text)
    return source.mapInArrow(count, kept.withColumn(name, F.lit(0).cast("long")).schema)
