"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs reject good German for its long words or good tables for their
symbols. Here each measure gets an upper fence per (language, source): the
third quartile plus ``FENCE`` interquartile ranges, but at least the measure's
smallest meaningful gap. The quartiles come from KLL sketches, which Spark
builds per task and merges; a pair with few documents borrows the merged
sketch of its language, or of the whole corpus.

Documents too short or too repetitive for any language fail outright.
Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import NOT_SPACE, fresh, let, small_side, stored, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

#: Measure of a document and the smallest gap above the third quartile that counts as odd.
MEASURES = {
    "symbols_per_word": 0.2,
    "capital_share": 0.15,
    "duplicate_line_share": 0.3,
    "repeat_word_share": 0.45,
    "chars_per_word": 3.0,
}
FENCE = 3.0
SKETCH_SIZE = 400
#: A (language, source) pair with fewer documents uses its language's sketch.
MIN_GROUP = 200


def _repeated_window_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Sorting numbers is much cheaper than sorting pairs of hash and place. So a
    number holds the place in as many low bits as the text needs, and the
    first bits of the hash above. Windows that look repeated by these are
    compared once more by the last bits.
    """
    place_bits = F.length(F.bin(F.size(w).cast("long")))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), place_bits) - 1

    def covered(starts: Column) -> Column:
        last = F.size(starts) - 1
        return F.aggregate(
            F.transform(
                starts,
                lambda s, k: F.when(k == last, F.lit(3)).otherwise(
                    F.least(F.lit(3), F.get(starts, k + 1) - s)
                ),
            ),
            F.lit(0).cast("long"),
            lambda a, b: a + b,
        )

    def twice(numbers: Column, mask: Column) -> Column:
        """The places, in order, of numbers whose bits above the place occur more than once."""

        def equal_ones(ordered: Column) -> Column:
            same = lambda x, k: F.coalesce(
                F.get(ordered, k).bitwiseXOR(x).bitwiseAND(F.bitwise_not(mask)) == 0, F.lit(False)
            )
            found = F.filter(ordered, lambda x, k: same(x, k + 1) | same(x, k - 1))
            return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask)))

        return let(F.sort_array(numbers), equal_ones)

    def repeated(hashes: Column, bits: Column, mask: Column) -> Column:
        first = F.transform(hashes, lambda h, k: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(k.cast("long")))
        last_bits = lambda place: F.call_function("shiftleft", F.get(hashes, place.cast("int")), bits)
        again = lambda places: F.transform(places, lambda p: last_bits(p).bitwiseOR(p))
        return let(twice(let(twice(first, mask), again), mask), covered)

    def search(hashes: Column) -> Column:
        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        found = let(
            F.struct(place_bits.alias("bits"), mask.alias("mask")), lambda m: repeated(hashes, m["bits"], m["mask"])
        )
        return F.when(some, found).otherwise(F.lit(0).cast("long"))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
    )
    return F.when(F.size(w) >= 3, let(windows, search)).otherwise(F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules use, over the whole text.

    ``n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines,
    n_repeat_words``; all 0 for a null or empty text. Windows are compared by
    hash within one text.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE))
    long = lambda c: c.cast("long")
    from_words = let(
        words(text),
        lambda w: F.struct(
            long(F.size(w)).alias("n_words"),
            long(F.char_length(F.array_join(w, ""))).alias("word_chars"),
            _repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    from_lines = let(
        lines,
        lambda x: F.struct(
            long(F.size(x)).alias("n_lines"),
            long(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        ),
    )
    return let(
        F.struct(from_words.alias("w"), from_lines.alias("l")),
        lambda s: F.struct(
            s["w"]["n_words"].alias("n_words"),
            s["w"]["word_chars"].alias("word_chars"),
            long(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
            long(F.regexp_count(text, F.lit("[A-Z]"))).alias("n_capitals"),
            s["l"]["n_lines"].alias("n_lines"),
            s["l"]["n_dup_lines"].alias("n_dup_lines"),
            s["w"]["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def _measures(c: Column) -> dict[str, Column]:
    per = lambda a, b: c[a] / F.greatest(c[b], F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeat_word_share": per("n_repeat_words", "n_words"),
        "chars_per_word": per("word_chars", "n_words"),
    }


def fences(counted: DataFrame, counts: str) -> DataFrame:
    """``lang, source`` and the upper fence of each measure, for every pair.

    ``counted`` has the columns ``lang``, ``source`` and the struct ``counts``.
    Null is a language and a source like any other.
    """
    measured = counted.where(F.col(counts)["n_words"] > 0).select(
        "lang", "source", *[m.alias(k) for k, m in _measures(F.col(counts)).items()]
    )
    sketch = [F.kll_sketch_agg_double(k, SKETCH_SIZE).alias(k) for k in MEASURES]
    merged = [F.kll_merge_agg_double(k, SKETCH_SIZE).alias(k) for k in MEASURES]
    by_pair = stored(
        measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketch), "sketches"
    )
    total = F.sum("n").alias("n")
    by_lang = by_pair.groupBy("lang").agg(total, *merged)
    overall = by_pair.agg(total, *merged)
    pack = lambda df, name: df.select(
        *[c for c in ("lang", "source") if c in df.columns],
        F.struct("n", *MEASURES).alias(name),
    )
    levels = (
        pack(by_pair, "pair")
        .join(pack(by_lang, "language").withColumnRenamed("lang", "l"), F.expr("lang <=> l"), "left")
        .join(F.broadcast(pack(overall, "corpus")), F.lit(True), "left")
    )
    chosen = (
        F.when(F.col("pair.n") >= MIN_GROUP, F.col("pair"))
        .when(F.col("language.n") >= MIN_GROUP, F.col("language"))
        .otherwise(F.col("corpus"))
    )
    quantile = lambda k, q: F.kll_sketch_get_quantile_double(F.col(f"chosen.{k}"), F.lit(q))
    fence = lambda k, gap: quantile(k, 0.75) + F.greatest(
        F.lit(gap), FENCE * (quantile(k, 0.75) - quantile(k, 0.25))
    )
    return levels.select("lang", "source", chosen.alias("chosen")).select(
        "lang", "source", *[fence(k, gap).alias(k) for k, gap in MEASURES.items()]
    )


def judged(docs: DataFrame, keep: list[str]) -> tuple[DataFrame, str]:
    """The columns ``keep`` of every row, one added struct column, and its name.

    The struct holds the counts of :func:`text_counts`, ``base_failed`` (too
    few words, or too many of them repeated) and ``kept`` (false if
    ``base_failed``, else whether every measure is within its fence). Texts
    are counted once; the rows wait in a stored table for the fences, which
    need all of them. An empty table gives an empty result.
    """
    name, lang, source = fresh(docs, "quality"), fresh(docs, "_lang"), fresh(docs, "_source")
    counted = stored(
        docs.select(
            *[docs[k] for k in keep],
            docs["lang"].alias(lang),
            docs["source"].alias(source),
            text_counts(docs["text"]).alias(name),
        ),
        "text-counts",
    )
    groups = counted.select(F.col(lang).alias("lang"), F.col(source).alias("source"), name)
    limits = small_side(stored(fences(groups, name), "fences"))
    fence = fresh(counted, "_fence")
    limits = limits.select(F.struct("lang", "source", *MEASURES).alias(fence))
    c, f = F.col(name), F.col(fence)
    failed = (c["n_words"] < MIN_WORDS) | (
        100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"]
    )
    within = F.lit(True)
    for k, m in _measures(c).items():
        within = within & F.coalesce(m <= f[k], F.lit(True))
    verdict = c.withField("base_failed", failed).withField("kept", ~failed & within)
    same_group = F.col(lang).eqNullSafe(f["lang"]) & F.col(source).eqNullSafe(f["source"])
    return counted.join(limits, same_group, "left").select(*keep, verdict.alias(name)), name


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns as they were."""
    rows, name = judged(docs, docs.columns)
    return rows.where(F.col(name)["kept"]).drop(name)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document."""
    rows, name = judged(docs, ["doc_id"])
    columns = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
    return rows.select("doc_id", *[F.col(name)[k].alias(k) for k in columns])
