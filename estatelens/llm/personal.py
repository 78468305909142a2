"""Personal data in texts, found and masked with Spark functions alone.

Regular expressions propose spans, checksums and ranges confirm them, and
words close to a span raise its score.  A span counts from a score of 0.5
on; strict kinds reach it on their own, loose ones need such a word.

All patterns are possessive and start only where a match can start, so their
time grows with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT = 40  # characters before and after a span that are searched for its words
RAISE = 0.3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number with country and check digits leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
        (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)) == 1


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    valid: Callable[[Column], Column]
    words: str
    score: float = 0.6


BYTE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.contains(t, F.lit("@")), lambda m: F.lit(True), "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda t: t.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
         lambda m: F.forall(F.split(m, r"\."), lambda part: part.rlike(BYTE)), "address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
         lambda m: F.length(digits(m)).between(13, 19) & luhn(digits(m)), "card|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda t: F.contains(t, F.lit("+")), lambda m: F.length(digits(m)).between(9, 15), "phone|call|mobile|tel"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"),
         lambda m: mod97(F.regexp_replace(m, " ", "")), "iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+.-])0[1-9][0-9]{1,4}[\x20-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9.-])",
         lambda t: t.rlike(r"(?i)phone|call|mobile|tel"), lambda m: F.length(digits(m)).between(9, 11),
         "phone|call|mobile|tel", 0.3),
)
BASE = ("email", "ip", "card", "phone")
MASKED_FIRST = ("email", "iban", "phone", "card", "ip", "local_phone")


def _near(text: Column, kind: Kind) -> Column:
    """For each match whether one of the kind's words stands within CONTEXT characters before or after it.

    The words are looked for only where the pattern matches, in the text itself, so other matches may lie between.
    """
    words = kind.words.split("|")
    before = "|".join(f"{w}.{{0,{CONTEXT - len(w)}}}" for w in words)
    after = "|".join(f".{{0,{CONTEXT - len(w)}}}{w}" for w in words)
    around = rf"(?={kind.pattern})(?:(?<=((?is:{before}))))?+{kind.pattern}(?:(?=((?is:{after}))))?+"
    group = lambda number: F.regexp_extract_all(text, F.lit(around), F.lit(number))
    return F.zip_with(group(1), group(2), lambda b, a: (b != "") | (a != ""))


def _found(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The matches with their scores, and the texts before, between and after them."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    scored = F.zip_with(matches, _near(text, kind), lambda m, near: F.struct(m.alias("match"), F.when(
        kind.valid(m), F.lit(kind.score) + F.when(near, RAISE).otherwise(0.0)).otherwise(0.0).alias("score")))
    return scored, F.split(text, kind.pattern, -1)


SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def spans(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans (kind, start, end, score), by kind and then start; positions count characters, the end is exclusive.

    Null and empty texts have none.
    """
    found = []
    for kind in kinds:
        matches, between = _found(text, kind)
        sized = F.zip_with(matches, F.slice(between, F.lit(1), F.size(matches)), lambda m, b: F.struct(
            F.length(b).alias("gap"), F.length(m["match"]).alias("size"), m["score"].alias("score")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        placed = F.aggregate(sized, start, lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["size"]).alias("at"),
            F.when(x["score"] >= THRESHOLD, F.array_append(done["spans"], F.struct(
                F.lit(kind.name).alias("kind"), (done["at"] + x["gap"]).alias("start"),
                (done["at"] + x["gap"] + x["size"]).alias("end"), x["score"].alias("score"))))
            .otherwise(done["spans"]).cast(SPAN).alias("spans")), lambda done: done["spans"])
        found.append(F.when(kind.hint(text), placed).otherwise(F.array().cast(SPAN)))
    return F.coalesce(F.concat(*found), F.array().cast(SPAN))


def masked(text: Column, kind: Kind) -> Column:
    """The text with the spans of one kind replaced by the kind's name in brackets; null stays null."""
    matches, between = _found(text, kind)
    parts = F.zip_with(between, matches, lambda b, m: F.concat(b, F.when(m.isNull(), "").when(
        m["score"] >= THRESHOLD, f"[{kind.name}]").otherwise(m["match"])))
    return F.when(kind.hint(text), F.array_join(parts, "")).otherwise(text)


def masked_all(df: DataFrame, text: str) -> DataFrame:
    """Mask all kinds in the text column, long spans first, as a phone number can hold what looks like an address."""
    for kind in sorted(KINDS, key=lambda k: MASKED_FIRST.index(k.name)):
        df = df.withColumn(text, masked(F.col(text), kind))
    return df
