"""Removing lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared in lower case without outer white space. Equal ones fall
together first. The rest are near if few words must be added, dropped or
replaced to turn one into the other. Such lines always share one of the runs
of two words that :func:`with_keys` picks, so none is missed. Each
connected group of lines keeps its first occurrence, in order of ``doc_id``
and place. Short lines are left alone, as headings and list items repeat
naturally. In scripts without spaces between words, such as Chinese or Thai,
each character counts as a word, but a line needs more of them.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import fresh, small_side, stored
from stationkit.llm.linking import SMALL_ROWS, components, linked_groups

MIN_WORDS = 5
#: A line with so many characters of scripts without spaces is long enough, too.
MIN_UNSPACED = 12
#: One in so many words of the longer line may be added, dropped or replaced.
WORDS_PER_EDIT = 5

GAP = r"\s\p{Z}"
#: The ranges hold all these scripts. They come first, since looking up a character's script is slow.
UNSPACED = (
    r"[\x{E00}-\x{1FFF}\x{2E80}-\x{10FFFF}"
    r"&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
)

#: Lines under a key are all compared with each other if there are at most so many.
FEW_LINES = 200
#: A posting is one number: so many low bits of the line's hash below the other bits of the key's.
LINE_BITS = 28
#: Pairs are tested by so many numbers of 64 bits before their texts are compared.
WIDE = 8


def _words(line: Column) -> Column:
    """What lies between white space, with characters of scripts without spaces one by one."""
    apart = F.when(line.rlike(UNSPACED), F.regexp_replace(line, f"({UNSPACED})", " $1 ")).otherwise(line)
    return F.array_remove(F.split(apart, f"[{GAP}]+"), "")


def with_keys(lines: DataFrame) -> DataFrame:
    """``id, about, keys`` for the rows ``id, line``: near lines share a key and have like ``about``.

    A run is two neighbouring words, or the first or last word with the end of
    the line. Replacing or dropping a word changes two runs at most, adding one
    changes one. A line of ``5 k`` to ``5 k + 3`` words thus loses at most ``2 k``
    of its runs, and one of ``5 k + 4`` words one more, as a longer line allows
    more edits. If every line takes one run more than that, in an order common to
    all lines, near lines have the first run that they share among those taken.
    The longest runs come first, since they are the rarest.

    ``about`` has the number of words ``n`` and, in 128 bits, whether an odd
    number of words fell on each bit. Replacing a word changes two bits at most,
    adding or dropping one changes one.
    """

    long = lambda x: F.lit(x).cast("long")
    # The sum of two such codes has the length of the run, from long to short, in its upper six bits.
    code = lambda x: F.shiftleft((31 - F.least(F.lit(31), F.octet_length(x))).cast("long"), 57) + F.shiftrightunsigned(F.xxhash64(x), 8)
    end = F.array(long(31 << 57))
    bit = lambda x, value: F.call_function("shiftleft", value, x.bitwiseAND(long(63)).cast("int"))
    upper = lambda x: F.shiftrightunsigned(x, 6).bitwiseAND(long(1))

    coded = lines.select("id", F.transform(_words(F.col("line")), code).alias("w")).withColumn("n", F.size("w"))
    lost = 2 * F.floor(F.col("n") / WORDS_PER_EDIT) + F.when(F.col("n") % WORDS_PER_EDIT == WORDS_PER_EDIT - 1, 1).otherwise(0)
    described = coded.select(
        "id", "n", lost.cast("int").alias("lost"),
        F.zip_with(F.concat(end, "w"), F.concat("w", end), lambda x, y: x + y).alias("runs"),
        F.aggregate("w", long(0), lambda bits, x: bits.bitwiseXOR(bit(x, upper(x)))).alias("a"),
        F.aggregate("w", long(0), lambda bits, x: bits.bitwiseXOR(bit(x, long(1)))).alias("b"),
    )
    keys = F.slice(F.sort_array(F.array_distinct("runs")), F.lit(1), F.col("lost") + 1)
    return described.select("id", F.struct("n", "a", F.col("a").bitwiseXOR(F.col("b")).alias("b")).alias("about"), keys.alias("keys"))


def _few_changes(n_a: Column, n_b: Column, changed: Column) -> Column:
    """Whether lines of so many words can be near if so many bits of odd numbers differ."""
    most = F.floor(F.greatest(n_a, n_b) / WORDS_PER_EDIT)
    longer = F.abs(n_a - n_b)  # so many edits at least add or drop a word
    return (longer <= most) & (changed <= 2 * most - longer)


def _may_be_near(a: Column, b: Column) -> Column:
    """Whether lines with these ``about`` can be near."""
    changed = F.bit_count(a["a"].bitwiseXOR(b["a"])) + F.bit_count(a["b"].bitwiseXOR(b["b"]))
    return _few_changes(a["n"], b["n"], changed)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, at, line`` of every line that is long enough, in the form that is compared."""
    rows = docs.where("doc_id is not null and text is not null")
    rows = rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    rows = rows.select("doc_id", "at", F.trim(F.lower("line")).alias("line"))
    spaced = F.col("line").rlike(f"^[{GAP}]*+(?:[^{GAP}]++[{GAP}]++){{{MIN_WORDS - 1}}}[^{GAP}]")
    return rows.where(spaced | F.col("line").rlike(f"(?:{UNSPACED}.*?){{{MIN_UNSPACED}}}"))


def _similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` of line hashes, a stored table, whose lines are near by edit distance.

    Texts only travel with pairs that pass a wider form of the test on ``about``,
    which says little about lines of more than a hundred words.
    """
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-lines")
    hashed = _lines(docs).select(F.xxhash64("line").alias("id"), "line")
    texts = hashed.join(small_side(ids, SMALL_ROWS), "id", "left_semi").groupBy("id").agg(F.min("line").alias("line"))
    codes = F.transform(_words(F.col("line")), lambda w: F.pmod(F.xxhash64(w), F.lit(0x8000)))
    # One character for each word, so that edit distance counts words.
    spelled = F.decode(F.unhex(F.array_join(F.transform("codes", lambda x: F.hex(x + 0x3000)), "")), "UTF-16BE")
    texts = texts.select("id", codes.alias("codes"))
    texts = stored(texts.select("id", spelled.alias("line"), F.size("codes").alias("n"), *_odd_bits(F.col("codes"))), "line-texts")

    side = lambda x, *columns: texts.select(F.col("id").alias(x), F.struct(*columns).alias(f"line_{x}"))
    wide = ["n", *(f"bits_{i}" for i in range(WIDE))]
    x, y = F.col("line_a"), F.col("line_b")
    changed = sum((F.bit_count(x[c].bitwiseXOR(y[c])) for c in wide[1:]), F.lit(0))
    close = pairs.join(side("a", *wide), "a").join(side("b", *wide), "b").where(_few_changes(x["n"], y["n"], changed))
    close = stored(close.select("a", "b"), "close-pairs")
    most = f"greatest(line_a.n, line_b.n) div {WORDS_PER_EDIT}"
    near = F.expr(f"levenshtein(line_a.line, line_b.line, int({most})) >= 0")
    return close.join(side("a", "n", "line"), "a").join(side("b", "n", "line"), "b").where(near).select("a", "b")


def _odd_bits(codes: Column) -> list[Column]:
    """``bits_0, bits_1, ...``: whether an odd number of words fell on each of ``64 * WIDE`` bits."""
    own = lambda i: F.filter(codes, lambda x: x % WIDE == i)
    flip = lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.floor(x / WIDE).cast("int") % 64))
    return [F.aggregate(own(i), F.lit(0).cast("long"), flip).alias(f"bits_{i}") for i in range(WIDE)]


def _shared_postings(lines: DataFrame) -> DataFrame:
    """``key, id, about, n`` for the rows ``id, line``: keys that ``n`` lines have, ``n > 1``.

    Most keys belong to one line only, so postings are kept small until those
    are gone: one number each, and only the first of a line has its ``about``.
    Lines or keys whose shortened hashes are equal just give more candidates.
    """
    low = F.lit((1 << LINE_BITS) - 1)
    # Every line has a key. The plain form would first test for that, and so make all keys twice.
    rows = with_keys(lines).select("id", "about", F.posexplode_outer("keys").alias("i", "key"))
    posting = F.shiftleft(F.shiftrightunsigned(F.xxhash64("key"), LINE_BITS), LINE_BITS).bitwiseOR(F.col("id").bitwiseAND(low))
    line = F.when(F.col("i") == 0, F.struct("id", "about")).alias("line")
    # Dealing them by an expression keeps its value out of the shuffled rows.
    key = F.shiftrightunsigned("posting", LINE_BITS)
    rows = rows.select(posting.alias("posting"), line).repartition(key)
    rows = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    rows = stored(rows.where("n > 1 or line is not null"), "line-postings")
    short = F.col("posting").bitwiseAND(low).alias("short")
    shared = rows.where("n > 1").select(key.alias("key"), short, "n")
    return shared.join(rows.where("line is not null").select(short, "line.*"), "short").select("key", "id", "about", "n")


def _near_groups(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``id, component`` of every line hash in ``lines`` that is near another one."""
    copies = lines.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = stored(copies.where("n > 1").drop("n"), "line-copies")
    texts = _lines(docs).withColumn("id", F.xxhash64("line")).join(small_side(copies, SMALL_ROWS), "id", "left")
    texts = texts.where(F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "at")))
    postings = _shared_postings(texts.select("id", "line"))

    few = postings.where(F.col("n") <= FEW_LINES).drop("n").repartition("key")
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(y, F.col("x.key") == F.col("y.key")).where("x.id < y.id")
    pairs = pairs.where(_may_be_near(F.col("x.about"), F.col("y.about")))
    pairs = stored(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "line-pairs")
    links = _similar(docs, pairs)
    many = stored(postings.where(F.col("n") > FEW_LINES).drop("n"), "frequent-postings")
    if not many.isEmpty():
        groups = linked_groups(many, _may_be_near, lambda pairs: _similar(docs, stored(pairs, "line-pairs")))
        links = links.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
    return components(links)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, at``: lines of ``docs`` that repeat an earlier one, counted from 0 in each text."""
    lines = stored(_lines(docs).select("doc_id", "at", F.xxhash64("line").alias("id")), "lines")
    groups = stored(_near_groups(docs, lines), "line-groups")

    placed = lines.join(small_side(groups, SMALL_ROWS), "id", "left").select(
        "doc_id", "at", F.coalesce("component", "id").alias("line")
    )
    first = placed.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1").drop("n"), "first-lines")
    later = placed.join(small_side(first, SMALL_ROWS), "line").where(F.struct("doc_id", "at") != F.col("first"))
    return stored(later.select("doc_id", "at").distinct(), "repeated-lines")


def without_repeated_lines(docs: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; ``count`` names an added column with their number.

    Every row stays, even if its text is then empty. Rows without a ``doc_id``
    keep their text, and rows that share one lose the same lines.
    """
    gone, key = fresh(docs, "_gone"), fresh(docs, "_key")
    repeated = repeated_lines(docs)
    few = repeated.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    by_doc = repeated.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("at").alias(gone))
    joined = docs.join(F.broadcast(by_doc) if few else by_doc, docs["doc_id"] == F.col(key), "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    removed = [F.coalesce(F.size(gone), F.lit(0)).alias(count)] if count else []
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], *removed)
