"""Chat training samples: conversations cut into windows within a token budget.

Prefix sums of the turns' tokens cut a conversation at turn borders.  Every
window starts with the system turn, if there is one, and repeats the last few
turns before it as history.  Only the assistant turns that are new in a window
count for the loss, so each is learned once.

A turn reads ``### role``, its text, and ``</turn>``, on lines of their own.
A backslash goes before every backslash and control string inside a text, so
that texts can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm import packing, wordcodes

MARKS = 8  # tokens that a turn's marks take, at most
STRETCH = 256  # turn numbers that are summed together, so that a very long conversation is shared out
START, END = "### ", "\n</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|###|</turn>)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_count(text: Column, path: str) -> Column:
    """How many tokens each text has in the vocabulary at ``path``."""
    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = packing.vocabulary(path)
        for batch in batches:
            done = [pa.array(words.encode(part)[0]) for part in wordcodes.slices(wordcodes.plain(batch))]
            yield pa.concat_arrays(done) if done else pa.array([], pa.int64())

    return counted(text)


def windows(turns: DataFrame, path: str, budget: int, history: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Format turns (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns (conv_id, window, formatted, repeated, loss): the number of leading
    turns that repeat earlier ones, and the character spans (start, end) under
    the loss.  Null texts and roles are empty.  Equal turn numbers are ordered by
    role and text.  Without turns there are no windows.  Only a turn that doesn't
    fit beside the system turn exceeds the budget; it stays whole, in a window of
    its own.  A quarter of the room is left for history: up to ``history`` turns,
    as many as fit.  ``store`` writes a table to shared storage and returns the
    copy, so that tokens are counted and turns are placed once.
    """
    order = ["turn", "role", "text"]
    sized = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    sized = store(sized.withColumn("tokens", token_count(F.col("text"), path) + MARKS)
                  .withColumn("stretch", F.floor(F.coalesce("turn", F.lit(-1)) / STRETCH)))
    local = Window.partitionBy("conv_id", "stretch").orderBy(*order)
    numbered = sized.withColumn("place", F.row_number().over(local))
    stretches = Window.partitionBy("conv_id").orderBy("stretch")
    before = stretches.rowsBetween(Window.unboundedPreceding, -1)
    opening = F.max(F.when((F.col("place") == 1) & (F.col("role") == "system"), F.col("tokens"))).alias("opening")
    starts = (numbered.groupBy("conv_id", "stretch").agg(F.count("*").alias("rows"), F.sum("tokens").alias("sum"), opening)
              .select("conv_id", "stretch", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows"),
                      F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum"),
                      # the tokens of the system turn, which every window repeats; 0 without one
                      F.coalesce(F.first("opening").over(stretches), F.lit(0)).alias("system")))
    # prefix sums leave out the system turn; cells of equal length are laid over them
    place = F.col("place") + F.col("rows")
    is_system = (place == 1) & (F.col("system") > 0)
    placed = (numbered.withColumn("end", F.sum("tokens").over(local.rowsBetween(Window.unboundedPreceding, 0)))
              .join(starts, ["conv_id", "stretch"])
              .select("conv_id", "role", "text", place.alias("place"), is_system.alias("is_system"),
                      F.when(is_system, 0).otherwise(F.col("tokens")).alias("tokens"),
                      (F.col("end") + F.col("sum") - F.col("system")).alias("end"),
                      F.greatest(F.lit(budget) - F.col("system"), F.lit(1)).alias("room"))
              .withColumn("cell_size", F.ceil(F.col("room") * 3 / 4))
              .withColumn("cell", F.floor((F.col("end") - F.col("tokens")) / F.col("cell_size"))))
    # what lies inside a cell fits; the turn that crosses its end joins if there is room, else has its own window
    cell = F.sum("tokens").over(Window.partitionBy("conv_id", "cell"))
    alone = (F.col("end") > (F.col("cell") + 1) * F.col("cell_size")) & (cell > F.col("room")) & (cell > F.col("tokens"))
    placed = store(placed.withColumn("window", 2 * F.col("cell") + alone.cast("int"))
                   .select("conv_id", "window", "place", "role", "text", "tokens", "room", "is_system"))
    filled = placed.groupBy("conv_id", "window").agg(
        F.min("place").alias("first"), (F.max("room") - F.sum("tokens")).alias("left"))
    # the turns right before a window, the nearest first, as long as they fit
    nearest = Window.partitionBy("conv_id", "window").orderBy(F.desc("place"))
    repeated = (filled.where(f"first > 1 and left >= {MARKS}")
                .select("conv_id", "window", "left", F.explode(F.sequence(F.greatest(F.col("first") - history, F.lit(1)), F.col("first") - 1)).alias("place"))
                .join(placed.where(~F.col("is_system")).drop("window"), ["conv_id", "place"])
                .withColumn("upto", F.sum("tokens").over(nearest)).where("upto <= left")) if history else placed.where("false")
    system = placed.where("is_system").drop("window").join(filled.where("first > 1").select("conv_id", "window"), "conv_id")
    columns = ["conv_id", "window", "place", "role", "text"]
    parts = (placed.select(*columns, F.lit(True).alias("new")).unionByName(repeated.select(*columns, F.lit(False).alias("new")))
             .unionByName(system.select(*columns, F.lit(False).alias("new"))))
    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", "\\\\\\\\\n"), F.lit("\n"))
    shown = parts.select("conv_id", "window", "place", "new", (F.col("new") & (F.col("role") == "assistant")).alias("learned"),
                         F.length(head).alias("head"), F.concat(head, escaped(F.col("text")), F.lit(END)).alias("shown"))
    upto = F.sum(F.length("shown")).over(Window.partitionBy("conv_id", "window").orderBy("place")).cast("int")
    listed = shown.withColumn("end", upto).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(
        F.struct("place", "learned", "head", "end", "shown", "new"))).alias("turns"))
    loss = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
        (t["end"] - F.length(t["shown"]) + t["head"]).alias("start"), (t["end"] - len(END)).alias("end")))
    return listed.select("conv_id", "window", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
                         F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated"), loss.alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The new turns (role, text) of each window and its learned texts, from the formatted text and its mask alone."""
    shown = F.split("formatted", END, -1)
    new = F.slice(shown, F.col("repeated") + 1, F.size(shown) - F.col("repeated") - 1)  # nothing follows the last mark
    role = rf"(?s)^{START}((?:\\.|[^\\\n])*+)\n"
    return formatted.select(
        "conv_id", "window", F.length("formatted").alias("size"),
        F.transform(new, lambda t: F.struct(unescaped(F.regexp_extract(t, role, 1)).alias("role"),
                                            unescaped(F.regexp_replace(t, role, "")).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
        .alias("learned"))
