"""Document fingerprints by winnowing, with Spark functions alone.

Every run of ``GRAM`` characters is hashed.  From each window of ``WINDOW``
consecutive hashes the smallest is chosen, the rightmost one on ties, and kept
with its position.  So any passage of GRAM + WINDOW - 1 characters that two
texts share leaves at least one common entry in both fingerprints.  Windows may
reach over either end of a text, so that short texts have several entries too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 64  # a power of two, as windows are doubled up to it
PLACE = (1 << 28) - 1  # the low bits of an entry hold its place, counted down so that the rightmost is the smallest
ROWS = 1000  # documents in a range
RANGES = 2000


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name`` (string) and ``name``_hashes (array of long) for the text column ``text``.

    The string lists the chosen hashes in hexadecimal, each with the position
    of its first character.  Texts are compared in lower case, with each run of
    white space as one space.  A text of fewer than GRAM characters has one
    hash; a null or empty one none.
    """
    plain, lows = f"_{name}_plain", f"_{name}_lows"
    tidy = F.btrim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+", " "))
    size = F.length(plain)
    grams = (F.when(size >= GRAM, F.regexp_extract_all(F.col(plain), F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1)))
             .when(size > 0, F.array(plain)).otherwise(F.array().cast("array<string>")))
    entries = F.transform(grams, lambda g, i: F.xxhash64(g).bitwiseAND(F.lit(~PLACE)).bitwiseOR(F.lit(PLACE).cast("long") - i))
    # each step is a column of its own, so that no step is computed again inside the next one
    df = df.withColumn(plain, tidy).withColumn(lows, entries)
    before = F.array_repeat(F.lit(None).cast("long"), WINDOW - 1)
    df = df.withColumn(lows, F.when(F.size(lows) > 0, F.concat(before, lows)).otherwise(F.col(lows)))
    reach = 1
    while reach < WINDOW:  # the smallest of twice as many entries; least() leaves out what lies beyond the ends
        df = df.withColumn(lows, F.zip_with(lows, F.slice(lows, F.lit(reach + 1), F.size(lows)), lambda a, b: F.least(a, b)))
        reach *= 2
    place = lambda e: F.lit(PLACE) - e.bitwiseAND(F.lit(PLACE).cast("long"))
    number = lambda e: F.shiftrightunsigned(e, 28)
    return (df.withColumn(lows, F.array_distinct(lows))
            .withColumn(name, F.array_join(F.transform(lows, lambda e: F.concat_ws(":", F.lower(F.hex(number(e))), place(e))), " "))
            .withColumn(f"{name}_hashes", F.transform(lows, number))
            .drop(plain, lows))


def likeness(left: str, right: str) -> Column:
    """The share of chosen hashes that two fingerprints have in common; 1 for two empty ones."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / union)


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_`` columns from the row with the next smaller ``key``; the last row is followed by the first.

    Rows are dealt into ranges of the key, of about ROWS rows and at most
    RANGES in number.  The first row of a range is also sent to the range
    before it, so each range finds its neighbours on its own and the texts are
    shuffled once.  Rows with equal keys follow each other in a fixed order.
    """
    keys = docs.select(F.col(key).alias("key"))
    ranges = min(RANGES, keys.count() // ROWS + 1)
    cuts = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * RANGES)).first()[0] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    inside = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col(key))) if cuts else F.lit(0)
    placed = docs.withColumn("_range", inside)
    tops = placed.groupBy("_range").agg(F.max(key).alias("top")).orderBy("_range").collect()  # one row per range
    after = {row.top: tops[(i + 1) % len(tops)]["_range"] for i, row in enumerate(tops)}
    also = F.lit(None).cast("int")
    if after:
        also = F.try_element_at(F.create_map(*[F.lit(x) for pair in after.items() for x in pair]), F.col(key))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(also.alias("range"), F.lit(True).alias("guest"))
    sent = placed.withColumn("_at", F.explode(F.filter(F.array(own, guest), lambda x: x["range"].isNotNull())))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc(key), F.xxhash64(*columns))
    return (sent.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_at.guest")).drop("_range", "_at"))
