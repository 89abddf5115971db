"""Personal data in whole texts: patterns propose, checksums confirm, context adjusts the score.

All patterns are written so that a search never goes back over a long run:
they begin only where a run begins and take runs whole.  Positions are code
points; they follow from the lengths of matches and of the text between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.llm.tables import read_documents

_LOCAL = r"[A-Za-z0-9._%+-]"
_DIGIT_RUN = r"[0-9](?<![0-9][0-9])"
#: Length of a whole IBAN, and the countries that use it.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_number() -> str:
    """What follows the check digits of an IBAN: as many signs as its country uses, in groups of four.

    For a country without a known length, all groups that follow are taken.
    """
    of = lambda countries: rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}"
    known = []
    for length, countries in _IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        known.append(rf"(?<={of(countries)})(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    other = rf"(?<!{of(' '.join(_IBAN_COUNTRIES.values()))})(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?"
    return f"(?:{'|'.join([*known, other])})"


#: Pattern of each kind, in output order.  The first four are always reported if their check holds.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"{_DIGIT_RUN}[0-9]*+(?:\.[0-9]++){{3}}",
    "card": rf"{_DIGIT_RUN}(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){{15,18}}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}" + _account_number() + r"(?![A-Za-z0-9])",
    # Signed tokens are several long runs joined by dots.
    "secret": r"[A-Za-z0-9_+/-](?<![A-Za-z0-9_+/-]{2})[A-Za-z0-9_+/-]{19,}+(?:\.[A-Za-z0-9_+/-]{20,}+)*+",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
#: What every text with a match contains; others need no search.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Score without context, and the words nearby that raise it.
_SCORES = {
    "email": (0.8, "mail|contact|write"),
    "ip": (0.6, "ip|address|host|server"),
    "card": (0.8, "card|visa|mastercard|credit|payment"),
    "phone": (0.7, "phone|call|tel|mobile|fax"),
    "iban": (0.8, "iban|account|bank"),
    "secret": (0.3, "token|secret|password|passwd|key|apikey|bearer|credential"),
}
_CONTEXT_ADDS, _LEAST_SCORE, _CONTEXT = 0.2, 0.5, 40
#: Where a word of context begins or ends: beside anything but a letter, as in ``api_key``, or at a capital, as in ``accessToken``.
_WORD_START, _WORD_END = r"(?:(?<!\p{L})|(?<=\p{Ll})(?=\p{Lu}))", r"(?:(?!\p{L})|(?<=\p{Ll})(?=\p{Lu}))"


def _mod97(value: Column) -> Column:
    """Remainder of an account number by 97, its first four characters moved to the end."""
    plain = F.regexp_replace(value, " ", "")
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    number = lambda sign: F.when(sign.between("0", "9"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
    return F.aggregate(
        F.array_remove(signs, ""), F.lit(0), lambda rest, sign: (rest * F.when(sign.between("0", "9"), 10).otherwise(100) + number(sign)) % 97
    )


def _confirmed(kind: str, value: Column) -> Column:
    """The check that a match must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _placed(text: Column, matches: Column, pattern: str) -> Column:
    """``start`` and ``value`` of all matches."""
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("found"))

    def add(done: Column, step: Column) -> Column:
        here = done["at"] + step["gap"]
        return F.struct(
            (here + F.coalesce(F.length(step["value"]), F.lit(0))).alias("at"),
            F.array_append(done["found"], F.struct(here.alias("start"), step["value"].alias("value"))).alias("found"),
        )

    return F.filter(F.aggregate(steps, start, add, lambda done: done["found"]), lambda x: x["value"].isNotNull())


def _scored(kind: str, text: Column, found: Column) -> Column:
    """Confirmed matches with the score that their context gives."""
    base, words = _SCORES[kind]

    def span(x: Column) -> Column:
        end = x["start"] + F.length(x["value"])
        first = F.greatest(x["start"] - _CONTEXT, F.lit(0))
        near = F.concat_ws(" ", F.substr(text, first + 1, x["start"] - first), F.substr(text, end + 1, F.lit(_CONTEXT)))
        score = F.lit(base) + F.when(near.rlike(rf"{_WORD_START}(?i:{words}){_WORD_END}"), _CONTEXT_ADDS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), end.alias("end"), score.alias("score"))

    spans = F.transform(F.filter(found, lambda x: _confirmed(kind, x["value"])), span)
    return spans if kind in BASE_KINDS else F.filter(spans, lambda x: x["score"] >= _LEAST_SCORE)


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to any table with ``text``: ``kind, start, end, score``, by kind and then start.

    ``end`` is exclusive.  Null and empty texts have an empty list.  A column
    of the input that is named ``spans`` is replaced.  Spans of different
    kinds may overlap.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    matches = {
        k: F.when(F.contains(text, F.lit(_NEEDS.get(k, ""))), F.regexp_extract_all(text, F.lit(p), F.lit(0))) for k, p in PATTERNS.items()
    }
    searched = docs.drop("spans").withColumn("spans", F.struct(*[m.alias(k) for k, m in matches.items()]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    each = [
        F.when(F.size(F.col("spans")[k]) > 0, _scored(k, text, _placed(text, F.col("spans")[k], p))).otherwise(none) for k, p in PATTERNS.items()
    ]
    return searched.withColumn("spans", F.concat(*each))


def masked(docs: DataFrame) -> DataFrame:
    """The same table with every span in ``text`` replaced by its kind, such as ``<email>``.

    Of overlapping spans, the one that begins first gives the name and the
    whole overlap goes.  Texts without spans stay as they are, null included.
    """
    columns = docs.columns
    found = with_spans(docs)
    ordered = found.withColumn("spans", F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(so_far: Column, span: Column) -> Column:
        fresh = F.concat(so_far["done"], F.substr(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"), F.when(span["start"] >= so_far["at"], fresh).otherwise(so_far["done"]).alias("done")
        )

    new = F.aggregate("spans", start, replace, lambda x: F.concat(x["done"], F.substr(text, x["at"] + 1)))
    return ordered.withColumn("text", F.when(F.size("spans") > 0, new).otherwise(text)).select(*columns)


def personal_data_spans(spark, folder: str) -> DataFrame:
    """Counts, a digest of the base kinds' spans and all spans for every document."""
    found = with_spans(read_documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
