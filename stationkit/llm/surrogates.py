"""Replacing personal data by surrogates of the same kind and form.

E-mail and IP addresses, phone and card numbers, access tokens and names after
a title are found by pattern, and such a name also where the same document
repeats it without the title. Nine digits in groups of three may be a quantity,
so they need a country code or a word like "tel" to be a phone number. Each distinct one gets a surrogate made with a
secret key: digits become digits, vowels vowels and consonants consonants of
the same script, punctuation and capitals stay where they are, parts of an IP
address stay valid, and given names keep an ending that suits the gender of
the title. The same entity has the same surrogate in every document, however
it is capitalised or punctuated.

Surrogates are checked against each other and against all entities found.
Whatever collides is made anew, so different entities stay different and no
surrogate is somebody's real data. Everything is made of DataFrame functions,
and only documents with findings are taken apart.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import fresh, let, stored

MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Mme|Señora|Señorita|Sra|Госпожа"
_NAME = r"(\p{Lu}[\p{L}'’-]*\p{L}(?<!['’]s))"
_NAMES = rf"(?:{_NAME}( ))?{_NAME}"
NAMES = ["given_m", "given_f", "family"]
_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"

#: Pattern groups in order. Kinds that start with "keep" are found but not replaced.
FINDS = {
    ("email",): r"(?<![\p{L}\p{N}])([\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++)",
    ("secret",): r"(?<![\p{L}\p{N}])([0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    ("keep_issuer", "token"): _START
    + r"(gh[a-z]_|github_pat_|glpat-|xox[a-z]-|[spr]k[-_]|hf_|npm_|AKIA|ASIA|AIza|eyJ)((?=[\w.-]*\d)[\w-]{16,}+(?:\.[\w-]{8,}+)*+)" + _END,
    ("token",): _START
    + r"((?=[A-Za-z]*+\d)(?=[A-Z0-9]*+[a-z])(?=[a-z0-9]*+[A-Z])[A-Za-z0-9]{24,}+"
    + r"|(?=[A-Za-z+/]*+\d)(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])[A-Za-z0-9+/]{40}(?![+/]))" + _END,
    ("ip6",): r"(?<![\p{L}\p{N}:.])"
    + rf"({_HEXTETS}{{7}}|(?=[A-Fa-f:]*+\d)(?=(?::*[0-9A-Fa-f]){{4}})(?:{_HEXTETS}{{0,6}})?::(?:{_HEXTETS}{{0,6}})?)(?![\p{{L}}\p{{N}}:])",
    ("ip",): r"(?<![\p{L}\p{N}.])(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?![\p{L}\p{N}]|\.\d)",
    ("card",): r"(?<![\p{L}\p{N}])(\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})(?![\p{L}\p{N}])",
    ("keep_country", "phone"): r"(?<![\p{L}\p{N}])(\+\d{1,3}[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])?\d{3}[ .-]\d{4})(?![\p{L}\p{N}])",
    ("keep_code", "phone"): rf"{_START}({_COUNTRY}[ .-]?(?:\(0\) ?)?)"
    + r"((?=(?:[ ()./-]{0,2}\d){6})\(?\d{1,12}\)?(?:[ ./-]?\d{2,8}){0,5})" + _END,
    ("phone",): r"(?<![\p{L}\p{N}]|\d[.,-])"
    + r"(0\d(?:[ .-]?\d\d){4}|\(?0\d{2,4}\)?(?: ?[/-] ?| )\d{2,8}(?:[ -]?\d{2,5}){1,3}|[679]\d\d(?: \d\d){3}"
    + r"|(?<=(?i:tel|tél|tlf|fono|móvil|phone|mobile|mobil|fon)\p{L}{0,4}[.:]{0,2} {0,2})\d{3}[ .-]?\d{3}[ .-]?\d{3})" + _END,
    ("keep_mr", "given_m", "keep_space", "family"): rf"(?<!\p{{L}})((?:{MALE})\.? ){_NAMES}",
    ("keep_mrs", "given_f", "keep_space", "family"): rf"(?<!\p{{L}})((?:{FEMALE})\.? ){_NAMES}",
}
PATTERN = "|".join(FINDS.values())
KINDS = [kind for group in FINDS for kind in group]

#: A character is replaced by one of the same row.
ALPHABETS = [
    "0123456789",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "áàâäãåéèêëíìîïóòôöõúùûü",
    "çñß",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρσςτφχψ",
]
HEX = "0123456789abcdef"

#: Marks around a finding and between its groups: code points that no text uses.
OPEN, NEXT, CLOSE = "﷐", "﷑", "﷒"

#: After so many colliding tries surrogates come from a wider space: they get longer,
#: and parts of an IP address may have any length.
TRIES = 12


def _segments(text: Column) -> Column:
    """The text in order as structs of ``kind`` and ``value``: findings and what lies between them."""
    marks = OPEN + NEXT.join(f"${i + 1}" for i in range(len(KINDS))) + CLOSE
    clean = F.translate(text, OPEN + NEXT + CLOSE, "")
    kinds = F.array(*map(F.lit, KINDS))
    between = lambda v: F.array(F.struct(F.lit("keep").alias("kind"), v.alias("value")))

    def opened(part: Column) -> Column:
        return let(
            F.split(part, CLOSE),
            lambda x: F.concat(
                F.filter(
                    F.transform(
                        F.split(F.get(x, F.lit(0)), NEXT),
                        lambda v, i: F.struct(F.get(kinds, i).alias("kind"), v.alias("value")),
                    ),
                    lambda s: s["value"] != "",
                ),
                between(F.get(x, F.lit(1))),
            ),
        )

    return let(
        F.split(F.regexp_replace(clean, PATTERN, marks), OPEN),
        lambda parts: F.flatten(
            F.transform(parts, lambda p, i: F.when(i == 0, between(p)).otherwise(opened(p)))
        ),
    )


def _with_mentions(segments: Column) -> Column:
    """``segments`` with the names found in them also taken out of the text between."""
    piece = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))

    def taken(all_: Column, names: Column) -> Column:
        any_name = F.concat(F.lit(r"(?<!\p{L})("), F.array_join(F.transform(names, lambda n: n["value"]), "|"), F.lit(r")(?!\p{L})"))
        kind = lambda v: F.get(F.filter(names, lambda n: n["value"] == v), F.lit(0))["kind"]
        # Every second part is a name.
        parts = lambda v: F.split(F.regexp_replace(v, any_name, F.lit(f"{OPEN}$1{OPEN}")), OPEN)
        apart = lambda v: F.transform(parts(v), lambda x, i: piece(F.when(i % 2 == 1, kind(x)).otherwise("keep"), x))
        return F.flatten(F.transform(all_, lambda s: F.when(s["kind"] == "keep", apart(s["value"])).otherwise(F.array(s))))

    return let(
        segments,
        lambda s: let(
            F.array_distinct(F.filter(s, lambda x: x["kind"].isin(NAMES))),
            lambda names: F.when(F.size(names) > 0, taken(s, names)).otherwise(s),
        ),
    )


def _entity(kind: Column, value: Column) -> Column:
    """What different spellings of one entity have in common."""
    numbers = F.regexp_replace(value, r"\D", "")
    return F.when(kind.isin("phone", "card"), numbers).otherwise(F.lower(value))


def _surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """A keyed surrogate for the common form of an entity, of equal length for the first tries."""
    secret = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), entity), 256)
    draw = lambda i, n: F.pmod(F.xxhash64(secret, i), F.lit(n)).cast("int")

    def letter(c: Column, i: Column) -> Column:
        new = F.when((kind == "secret") | ((kind == "ip6") & (c != ":")), F.substring(F.lit(HEX), draw(i, 16) + 1, F.lit(1)))
        for row in ALPHABETS:
            new = new.when(F.instr(F.lit(row), c) > 0, F.substring(F.lit(row), draw(i, len(row)) + 1, F.lit(1)))
        return new.otherwise(c)

    def number(part: Column, i: Column) -> Column:
        n = F.length(part)
        return (
            F.when(attempt > TRIES, draw(i, 256)).when(n == 1, draw(i, 10)).when(n == 2, draw(i, 90) + 10).otherwise(draw(i, 156) + 100).cast("string")
        )

    tail = F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]*$", 0)).otherwise(F.lit(""))
    head = F.substring(entity, F.lit(1), F.length(entity) - F.length(tail))
    spelled = F.array_join(F.transform(F.split(head, ""), letter), "")
    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    ending = F.when(kind == "given_f", F.when(cyrillic, "а").otherwise("a")).when(
        kind == "given_m", F.when(cyrillic, "н").otherwise("n")
    )
    stem = F.substring(spelled, F.lit(1), F.length(spelled) - 1)
    longer = F.when(attempt > TRIES, F.substring(F.translate(secret, HEX, "aeioubdfgklmnrst"), F.lit(1), F.lit(12))).otherwise("")
    digits = F.when(attempt > TRIES, F.substring(F.translate(secret, HEX, "0123456789012345"), F.lit(1), F.lit(12))).otherwise("")
    whole = F.regexp_replace(F.substring(secret, F.lit(1), F.lit(32)), r"(.{4})(?=.)", "$1:")
    return (
        F.when((kind == "ip6") & (attempt > TRIES), whole)
        .when(kind == "ip", F.array_join(F.transform(F.split(entity, r"\."), number), "."))
        .when(ending.isNotNull(), F.concat(stem, longer, ending))
        .when(kind.isin("phone", "card", "secret", "ip6"), F.concat(spelled, digits))
        .otherwise(F.concat(longer, spelled, tail))
    )


def _in_form_of(value: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate with the capitals and punctuation of ``value``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(acc: Column, c: Column) -> Column:
        new = F.substring(surrogate, acc["at"], F.lit(1))
        cased = F.when((c != F.lower(c)), F.upper(new)).otherwise(new)
        stays = kind.isin("phone", "card") & ~c.rlike(r"\d")
        return F.struct(
            F.concat(acc["out"], F.when(stays, c).otherwise(cased)).alias("out"),
            F.when(stays, acc["at"]).otherwise(acc["at"] + 1).alias("at"),
        )

    return F.aggregate(
        F.split(value, ""),
        start,
        put,
        lambda acc: F.concat(acc["out"], F.substring(surrogate, acc["at"], F.length(surrogate))),
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for the distinct rows of ``entities`` (``kind, entity``).

    Each round proposes a surrogate for what is left. A proposal fails if it
    is an entity itself, was given before, or goes to another entity that comes
    first in order. Phone numbers and the like can fill their space, so after
    ``TRIES`` rounds proposals come from a wider one, until none fails.
    """
    entities = stored(entities.distinct(), "entities")
    left, done = entities, None
    for attempt in count():
        proposal = _surrogate(key, F.col("kind"), F.col("entity"), F.lit(attempt))
        order = Window.partitionBy("kind", "surrogate").orderBy("entity")
        tried = left.withColumn("surrogate", proposal).withColumn("place", F.row_number().over(order))
        taken = entities.select("kind", F.col("entity").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "surrogate"))
        taken = taken.distinct().withColumn("taken", F.lit(True))
        tried = tried.join(taken, ["kind", "surrogate"], "left")
        good = (F.col("place") == 1) & F.col("taken").isNull()
        tried = stored(tried.select("kind", "entity", "surrogate", good.alias("good")), "surrogates")
        given = tried.where("good").drop("good")
        done = given if done is None else done.unionByName(given)
        left = tried.where("not good").select("kind", "entity")
        if left.isEmpty():
            break
    return done


def with_surrogates(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced; ``count`` names an added column with their number.

    Whoever knows ``key`` can link surrogates to known data, so keep it
    secret. Null texts stay null.
    """
    row, parts, n = fresh(docs, "_row"), fresh(docs, "_parts"), count or fresh(docs, "_found")
    # Most texts lack what every finding needs, and a quick look tells.
    likely = docs["text"].rlike("[@0-9]|:[0-9A-Fa-f]{0,4}:") | docs["text"].rlike(rf"(?:{MALE}|{FEMALE})\.? \p{{Lu}}")
    found = F.coalesce(likely & docs["text"].rlike(PATTERN), F.lit(False))
    clean = docs.where(~found).withColumn(n, F.lit(0))
    hits = stored(
        docs.where(found).withColumn(parts, _with_mentions(_segments(docs["text"]))).drop("text").withColumn(row, F.monotonically_increasing_id()),
        "findings",
    )
    pieces = hits.select(F.col(row).alias("row"), F.posexplode(parts).alias("at", "part")).select(
        "row", "at", "part.kind", "part.value"
    )
    replaced = ~F.col("kind").startswith("keep")
    entity = F.when(replaced, _entity(F.col("kind"), F.col("value")))
    pieces = pieces.withColumn("entity", entity)
    table = surrogate_table(pieces.where("entity is not null").select("kind", "entity"), key)
    new = F.when(
        F.col("surrogate").isNotNull(), _in_form_of(F.col("value"), F.col("surrogate"), F.col("kind"))
    ).otherwise(F.col("value"))
    texts = (
        pieces.join(table, ["kind", "entity"], "left")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", new.alias("value")))).alias("all"),
            F.count("surrogate").cast("int").alias(n),
        )
        .select(F.col("row").alias(row), F.array_join(F.transform("all", lambda p: p["value"]), "").alias("text"), n)
    )
    done = hits.drop(parts).join(texts, row).drop(row)
    result = clean.unionByName(done)
    return result if count else result.drop(n)
