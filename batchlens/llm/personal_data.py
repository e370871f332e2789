"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression, so texts never leave the JVM. The patterns are written so that each character
is looked at a bounded number of times, also in very long runs of digits or letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.spans import matches, placed
from batchlens.sources.text import read_table

# Characters of an IBAN by country code, from the registry and, for countries outside it, from their banks' practice.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
# Kinds in the order in which spans with the same start are listed, with their patterns. A search tries a pattern at every
# character, so each begins with the test that is quickest to rule a place out, before it looks behind or tries countries.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": "(?=[A-Z][A-Z][0-9][0-9])(?<![A-Za-z0-9])(?:" + "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, countries in IBAN_LENGTHS.items()
    ) + ")(?![A-Za-z0-9])",
    "local_phone": r"(?=[(0-9])(?<![0-9+(]|\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    # The quoted value of an assignment or a setting.
    "secret": r"(?<=[\"'])(?<=[:=] ?[\"'])[A-Za-z0-9+/_.=-]{16,}+(?=[\"'])",
}
# What every match of a kind holds: texts without it need no search.
HOLDS = {"email": "@"}
BASE = ("email", "ip", "card", "phone")
# Score without context, and words that raise it when they stand within REACH characters before the span.
REACH = 40
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "secret": 0.3}
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|login",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile",
    "iban": "iban|account|bank",
    "local_phone": "phone|call|tel|mobile|fax",
    "secret": "token|secret|passw|key|credential|auth",
}
LEAST = 0.5
SPAN = "struct<start:int,rank:int,stop:int,kind:string,score:double>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN's remainder is 1: the first four characters go last, letters count as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(match, "[.]"), lambda p: (F.length(part(p)) < 3) | (
            (F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return F.when(F.length(digits(match)).between(14, 19), luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(digits(match)).between(10, 15)
    if kind == "secret":  # words alone are names of things
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return mod97(match) if kind == "iban" else F.lit(True)


def spans_of(kind: str, found: Column) -> Column:
    """Confirmed spans of a kind, from its matches. Positions count code points, the end is exclusive."""
    def judge(start: Column, before: Column, match: Column) -> Column:
        near = F.lower(before).rlike(CONTEXT[kind])
        score = F.lit(SCORES[kind]) + F.when(near, 0.2).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"),
                        (start + F.length(match)).alias("stop"), F.lit(kind).alias("kind"), score.alias("score"))
        return F.when(valid(kind, match) & (score >= LEAST), span)

    return placed(found, F.length, judge, SPAN, REACH)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``personal_data``: an array of ``start, rank, stop, kind, score`` in order.

    ``docs`` needs a ``text``; a column of the new name is replaced. NULL and empty texts have an empty array.
    Spans of different kinds may overlap; those of one kind never do.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({f"_{k}": matches(text, p, HOLDS.get(k, "")) for k, p in PATTERNS.items()})
    spans = F.array_sort(F.concat(*(spans_of(k, F.col(f"_{k}")) for k in PATTERNS)))
    return found.withColumn("personal_data", spans).drop(*(f"_{k}" for k in PATTERNS))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    def step(state: Column, x: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, x["start"] - state["at"])
        out = F.when(x["start"] < state["at"], state["out"]).otherwise(
            F.concat(state["out"], F.array(kept, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))))
        return F.struct(F.greatest(state["at"], x["stop"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    join = lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, s["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, join)).otherwise(text)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    Columns: ``doc_id``, counts ``n_email, n_ip, n_card, n_phone``, ``base_sha256`` of those kinds' spans written
    as ``kind:start:stop``, and ``spans`` with those of all kinds.
    """
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    written = lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])
    base = F.filter("personal_data", lambda x: x["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("personal_data", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(F.array_join(F.transform(base, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("personal_data", written), ",").alias("spans"))
