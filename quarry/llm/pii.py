r"""Find personal data in whole texts with built-in functions only.

Patterns propose spans; checks confirm them: Luhn for payment cards, mod 97 for
bank accounts, ranges and digit counts for addresses and phones. Proposals
without a check of their own start at a low score that a fitting word nearby
raises over the threshold. Patterns never go back over what they have read, so
a text of any length takes time in proportion to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality import bound

THRESHOLD = 0.7
CONTEXT_CHARS = 40

# Countries by the length of their account numbers, the two letters and two check digits included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())

_LOCAL = "[A-Za-z0-9._%+-]"
# A proposal may start where the last one ended or where its first run starts. Most characters are no digits: a look for one passes them fastest.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
    "ssn": r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9])[A-Za-z0-9_]{24,}+(?![A-Za-z0-9])",
}
MARKS = {"email": "@"}  # what every match holds; texts without it aren't searched
# Score without a word nearby, and the words on either side of a span that raise it by 0.4; underscores may join them to others.
_WORD = r"(?i)(?<![\pL\pN])(?:{})(?![\pL\pN])"
CONTEXT = {
    "ssn": (0.4, _WORD.format("ssns?|social security|tax id|sozialversicherung|seguro social|sécurité sociale")),
    "secret": (0.3, _WORD.format("token|secret|password|passwd|api[_ -]?key|access[_ -]?key")),
}


def surroundings(gaps: Column, found: Column, context: str) -> Column:
    """What stands around each match, up to ``CONTEXT_CHARS`` on either side.

    Other matches count only by the context words in them, and marks between
    two matches not at all, so one word serves a whole list.
    """
    said = F.transform(gaps, lambda gap, i: F.when((i > 0) & (i < F.size(found)) & ~gap.rlike(r"[\pL\pN]"), "").otherwise(gap))
    names = F.transform(found, lambda value: F.regexp_extract(value, context, 0))
    none = F.struct(F.lit("").alias("near"), F.array().cast("array<string>").alias("all"))

    def gathered(parts: Column, add: Callable[[Column, Column], Column]) -> Column:
        def step(state: Column, part: Column) -> Column:
            return F.transform(F.array(add(state["near"], part["gap"])), lambda near: F.struct(
                add(near, part["name"]).alias("near"), F.concat(state["all"], F.array(near)).alias("all")))[0]

        return F.aggregate(parts, none, step, lambda state: state["all"])

    def parts(first: int) -> Column:
        return F.zip_with(F.slice(said, F.lit(first), F.size(found)), names, lambda gap, name: F.struct(gap.alias("gap"), name.alias("name")))

    before = gathered(parts(1), lambda near, more: F.right(F.concat(near, more), F.lit(CONTEXT_CHARS)))
    after = gathered(F.reverse(parts(2)), lambda near, more: F.left(F.concat(more, near), F.lit(CONTEXT_CHARS)))
    return F.zip_with(before, F.reverse(after), lambda b, a: F.concat_ws("\n", b, a))


def proposals(text: Column, kind: str) -> Column:
    """Every match with its place in code points and, if its kind needs context, what stands around it.

    Most texts hold no match. They are read once, as only matches need the text between them.
    """
    pattern = PATTERNS[kind]
    none = F.array().cast("array<string>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind in MARKS:
        matches = F.when(text.contains(MARKS[kind]), matches).otherwise(none)

    def with_gaps(found: Column) -> Column:
        return F.struct(found.alias("found"), F.when(F.size(found) > 0, F.split(text, pattern)).otherwise(none).alias("gaps"))

    return bound(bound(matches, with_gaps), lambda r: placed(r["gaps"], r["found"], kind))


def placed(gaps: Column, found: Column, kind: str) -> Column:
    """The matches with their places, from the text between them."""
    near = surroundings(gaps, found, CONTEXT[kind][1]) if kind in CONTEXT else F.array().cast("array<string>")
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["end"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.zip_with(spans, near, lambda span, around: span.withField("near", around))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod_97(iban: Column) -> Column:
    """Remainder of an account number read with its first four characters last and letters as 10 to 35."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    number = F.transform(F.filter(turned, lambda c: c != ""), lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48))
    return F.aggregate(number, F.lit(0), lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97)


def confirmed(kind: str, span: Column) -> Column:
    """Whether a proposal's own check, or its score with the words around it, confirms it."""
    value = span["value"]
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    if kind == "iban":
        return mod_97(value) == 1
    score, context = CONTEXT[kind]
    varied = F.lit(kind != "secret") | (value.rlike("[0-9]") & value.rlike("[A-Za-z]"))
    return varied & (F.lit(score) + F.when(span["near"].rlike(context), 0.4).otherwise(0.0) >= THRESHOLD - 1e-9)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Confirmed spans of every whole text: ``doc_id`` and an array of ``start, end`` for each kind.

    Places are in code points, ends exclusive. Null and empty texts have empty
    arrays; every input row gives one row. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", *[proposals(text, kind).alias(kind) for kind in PATTERNS])

    def places(kind: str) -> Column:
        spans = F.filter(kind, lambda span: confirmed(kind, span))
        return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"))).alias(kind)

    return found.select("doc_id", *map(places, PATTERNS))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents; further kinds follow the four basic ones in ``spans``."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def written(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    basic = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in basic],
        F.sha2(F.array_join(F.concat(*[written(k) for k in basic]), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*map(written, PATTERNS)), ",").alias("spans"),
    )
