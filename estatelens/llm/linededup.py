"""Removal of lines that many documents share.

The index of lines is kept in sorted runs: tables bucketed and sorted by line,
one row per line with the number of documents that hold it and the last of
them.  A new batch of lines meets the runs in a merge anti join, which leaves
out what they have settled already, and adds the rest as a run of its own.
When a level has ``FAN`` runs they are merged into one run of the next level,
so the index stays at a few runs however many batches arrive.

A line's key is the line without white space around it, A-Z in lower case.
Keys shorter than ``MIN_CHARS`` characters never count as shared.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import wordcodes
from estatelens.workspace import output_path

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FAN = 3  # runs of one level that are merged into the next
COMMON = 1000  # a line in more than one of so many documents (and in FEW at least) never meets others in a shuffle
FEW = 10_000


def hashed_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, list[bytes]]:
    """Each line's text number, the lines, which of them are long enough to be shared, and the hashes of those."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    keys = pc.ascii_lower(pc.utf8_trim(lines, " \t\n\x0b\x0c\r"))
    long = pc.greater_equal(pc.utf8_length(keys), MIN_CHARS)
    hashes = [xxhash.xxh3_128_digest(key) for key in keys.filter(long).cast(pa.large_binary()).to_pylist()]
    return pc.list_parent_indices(split).to_numpy(), lines, long.to_numpy(zero_copy_only=False), hashes


def long_lines(docs: DataFrame) -> DataFrame:
    """One row (id, line) per document (id, text) and different line in it that is long enough; ``line`` is a 16-byte hash."""
    schema = docs.select("id").schema

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in wordcodes.slices(wordcodes.plain(batch.column(1))):
                rows, _, long, hashes = hashed_lines(texts)
                pairs = dict.fromkeys(zip(rows[long].tolist(), hashes))
                ids = batch.column(0).take(pa.array([done + row for row, _ in pairs], pa.int64()))
                yield pa.record_batch({"id": ids, "line": pa.array([line for _, line in pairs], pa.binary())})
                done += len(texts)

    return docs.select("id", "text").mapInArrow(found, schema.add("line", "binary"))


@dataclass
class LineRuns:
    """The index: names of bucketed tables (line, docs, last), by level."""

    spark: SparkSession
    min_docs: int = MIN_DOCS
    levels: list[list[str]] = field(default_factory=lambda: [[]])

    def __post_init__(self) -> None:
        self.folder = output_path(self.spark, "line_runs")

    def write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def merged(self, names: list[str]) -> DataFrame:
        # read as plain files: a union of bucketed tables may be taken for one that is bucketed itself
        rows = self.spark.read.schema(self.spark.table(names[0]).schema).parquet(*[f"{self.folder}/{name}" for name in names])
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame, common: int) -> None:
        """Add a batch of different lines per document (id, line).

        A line is settled once ``min_docs`` documents hold it and none of the
        batch comes after the last of them.  Lines in ``common`` documents of
        a batch are added all the same, so that the index knows them as common.
        """
        new = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last")).alias("new")
        for name in [name for level in self.levels for name in level]:
            run = self.spark.table(name).where(F.col("docs") >= self.min_docs).alias("run")
            new = new.join(run, F.expr(f"new.line = run.line and new.last <= run.last and new.docs < {common}"), "left_anti").alias("new")
        self.write(new, 0)
        level = 0
        while len(self.levels[level]) >= FAN:
            old, self.levels[level] = self.levels[level], []
            self.write(self.merged(old), level + 1)
            self.forget(old)
            level += 1

    def shared(self) -> DataFrame:
        """The lines (line, docs, last) that at least ``min_docs`` documents hold; of settled ones ``docs`` is a lower bound."""
        return self.merged([name for level in self.levels for name in level]).where(F.col("docs") >= self.min_docs)

    def forget(self, names: list[str]) -> None:
        """Take runs out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self.forget([name for level in self.levels for name in level])
        self.levels = [[]]


def surplus_lines(lines: DataFrame, shared: DataFrame, common: int) -> DataFrame:
    """Per document the shared lines that a later document holds too: (id, surplus).

    The common lines are few, at most as many as ``COMMON`` documents have in
    each batch, and go to every task; so no key of the shuffle has many rows.
    """
    known = F.broadcast(shared.where(F.col("docs") >= common).select("line", F.col("last").alias("common_last")))
    marked = lines.join(known, "line", "left")
    rest = marked.where("common_last is null").join(shared.where(F.col("docs") < common), "line").where("id < last")
    return (marked.where("id < common_last").select("id", "line").union(rest.select("id", "line"))
            .groupBy("id").agg(F.collect_set("line").alias("surplus")))


def without_lines(texts: pa.Array, surplus: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are listed for it, with its number of lines and of dropped ones."""
    dropping = surplus.is_valid()
    texts = wordcodes.plain(texts)
    total = pc.add(pc.count_substring(texts, "\n"), 1).cast(pa.int64())
    numbers = np.flatnonzero(dropping.to_numpy(zero_copy_only=False))
    dropped, kept = np.zeros(len(texts), np.int64), []
    lists = surplus.filter(dropping)
    for part in wordcodes.slices(texts.filter(dropping)):
        rows, lines, long, hashes = hashed_lines(part)
        unwanted = [set(own) for own in lists.slice(len(kept), len(part)).to_pylist()]
        places = np.flatnonzero(long)
        gone = places[[h in unwanted[row] for row, h in zip(rows[places].tolist(), hashes)]]
        stay = np.ones(len(lines), bool)
        stay[gone] = False
        np.add.at(dropped, numbers[len(kept) + rows[gone]], 1)
        ends = np.concatenate(([0], np.cumsum(np.bincount(rows[stay], minlength=len(part)))))
        left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines.filter(pa.array(stay)).cast(pa.string()))
        kept += pc.binary_join(left, "\n").to_pylist()
    if kept:
        texts = pc.replace_with_mask(texts, dropping, pa.array(kept, pa.large_string()))
    return pa.StructArray.from_arrays([total, pa.array(dropped), texts.cast(pa.string())], ["n_lines", "n_dropped", "text"])


def without_shared_lines(docs: DataFrame, keep: Callable[[DataFrame], DataFrame], min_docs: int = MIN_DOCS,
                         batches: int = BATCHES) -> DataFrame:
    """Documents (id, text) without shared lines: (id, n_lines, n_dropped, text).

    A line that at least ``min_docs`` documents hold stays only in the one with
    the largest id, each time it occurs there.  Lines are counted before any are
    dropped.  A null text is an empty one, which has one empty line.  Rows with
    the same id count as documents of their own, and each of them keeps a line
    that stays in that id.  Other columns are left out; an empty table gives an
    empty one.  ``keep`` stores an intermediate table.  Documents arrive in ``batches`` from the largest
    ids down; the result doesn't depend on their number.
    """
    lines = keep(long_lines(docs))
    common = FEW + docs.count() // COMMON
    cuts = docs.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 10_000)).first()[0] if batches > 1 else None
    bounds = [None, *sorted(set(cuts or [])), None]
    runs = LineRuns(docs.sparkSession, min_docs)
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        batch = lines if low is None else lines.where(F.col("id") > low)
        runs.add(batch if high is None else batch.where(F.col("id") <= high), common)
    shared = keep(runs.shared())
    runs.close()
    surplus = surplus_lines(lines, shared, common)
    kept = F.arrow_udf(without_lines, "n_lines long, n_dropped long, text string")
    return (docs.select("id", "text").join(surplus, "id", "left")
            .select("id", kept("text", "surplus").alias("kept")).select("id", "kept.*"))
