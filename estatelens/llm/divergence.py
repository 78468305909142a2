"""How far the sources of a language differ in the terms that they use.

Terms are counted in numpy.  A term of up to 8 bytes is packed into one 64-bit
word and one of up to 16 into two; these are radix-sorted, and equal neighbours
counted.  Longer terms go to buckets by length, each sorted by its bytes.  So
Spark shuffles one row per source and different term of a batch of texts.

A term's share in a source is smoothed by two occurrences, in parts of
``SCALE``.  Two sources differ by the sum of (p - q)^2 / (p + q) over all kept
terms.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm import wordcodes

SCALE = 1_000_000_000
CELLS = 1 << 20  # shares in one dense block
BYTES = np.arange(256, dtype=np.uint8)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LETTERS = np.where(UPPER, BYTES + 32, np.where((BYTES >= 128) | ((BYTES >= 97) & (BYTES <= 122)), BYTES, 0)).astype(np.uint8)
FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9)], np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by one or more 64-bit words, 16 bits at a time from the lowest."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digits[order], kind="stable")]
    return order


def term_runs(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Group, occurrences, documents and term of each different pair of group and term.

    ``texts`` has no nulls, and those of a group follow each other.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return
    letters = np.zeros(size + 16, np.uint8)
    letters[:size] = LETTERS[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    inside = letters[:size + 1] > 0
    border = np.zeros(size + 1, bool)
    border[ends - ends[0]] = True
    starts = np.flatnonzero(inside[:-1] & (border[:-1] | ~np.concatenate(([False], inside[:-2]))))
    sizes = np.flatnonzero(inside[:-1] & (border[1:] | ~inside[1:])) + 1 - starts
    texts_of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, ends - ends[0])))
    packed = np.ndarray((size + 9,), ">u8", letters, strides=(1,))  # the 8 bytes from each place on
    width = 8
    while len(starts):
        fits = sizes <= width
        own, length, text = starts[fits], sizes[fits], texts_of[fits]
        starts, sizes, texts_of = starts[~fits], sizes[~fits], texts_of[~fits]
        if len(own) and width <= 16:
            words = [packed[own].astype(np.uint64) & FIRST_BYTES[np.minimum(length, 8)]]
            if width == 16:
                words.append(packed[own + 8].astype(np.uint64) & FIRST_BYTES[length - 8])
            order = radix_order(words)
            table = np.stack(words, axis=1)[order].astype(">u8")
            fresh = (table[1:] != table[:-1]).any(axis=1)
            table = table.view(np.uint8)
        elif len(own):
            places = own[:, None] + np.arange(width)
            table = np.where(np.arange(width) < length[:, None], letters[np.minimum(places, size)], 0).astype(np.uint8)
            keys = table.view(f"S{width}").ravel()
            order = np.argsort(keys, kind="stable")
            table, keys = table[order], keys[order]
            fresh = keys[1:] != keys[:-1]
        if len(own):
            text, length = text[order], length[order]
            fresh_group = fresh | (np.diff(groups[text]) != 0)
            first = np.flatnonzero(np.concatenate(([True], fresh_group)))
            documents = np.add.reduceat(np.concatenate(([True], fresh_group | (np.diff(text) != 0))).astype(np.int64), first)
            length = length[first]
            ends_of = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            data = table[first][np.arange(table.shape[1]) < length[:, None]]
            terms = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends_of), pa.py_buffer(data)])
            yield groups[text[first]], np.diff(first, append=len(text)), documents, terms
        width *= 2


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents (lang, source, term, n, docs) of each term, over docs (lang, source, text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
            names = batch.select(["lang", "source"])
            pairs = list(zip(*(column.to_pylist() for column in names.columns)))
            groups = np.cumsum([i > 0 and pair != pairs[i - 1] for i, pair in enumerate(pairs)])
            firsts = np.unique(groups, return_index=True)[1]
            done = 0
            for texts in wordcodes.slices(wordcodes.plain(batch.column(2))):
                for group, n, documents, terms in term_runs(texts, groups[done:done + len(texts)]):
                    own = names.take(pa.array(firsts[group]))
                    yield pa.record_batch([*own.columns, terms, pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "docs"])
                done += len(texts)

    return (docs.select("lang", "source", "text")
            .mapInArrow(counted, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term, from 1 up; as decimals, since the products outgrow 64 bits."""
    return F.expr("1L") + F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                          (total + 2 * kept).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def differences(shares: DataFrame, absent: dict[str, list[int]]) -> DataFrame:
    """The sum of distances of two sources (lang, a, b, value), a < b, over rows of terms (lang, numbers, shares).

    ``absent`` gives, by language and number of the source, the share of a term
    that the source doesn't have.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                base = np.array(absent[lang])
                places = np.flatnonzero(langs.indices.to_numpy() == code)
                step = max(1, CELLS // len(base))
                for start in range(0, len(places), step):
                    rows = batch.take(pa.array(places[start:start + step]))
                    block = np.tile(base[:, None], len(rows))
                    block[rows.column(1).flatten().to_numpy(),
                          np.repeat(np.arange(len(rows)), rows.column(1).value_lengths().to_numpy())] = rows.column(2).flatten().to_numpy()
                    for a in range(len(base) - 1):
                        own, other = block[a], block[a + 1:]
                        gap = own - other
                        value = (gap * gap // (own + other)).sum(axis=1)
                        yield pa.record_batch({"lang": pa.array([lang] * len(value)), "a": pa.array(np.full(len(value), a)),
                                               "b": pa.array(np.arange(a + 1, len(base))), "value": pa.array(value)})

    return (shares.mapInArrow(summed, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, keep: Callable[[DataFrame], DataFrame], min_docs: int = 10, top: int = 10) -> DataFrame:
    """What sets sources apart, over docs (lang, source, text): (lang, source, part, item, value, rank).

    Part ``pair`` lists every other source of the language with the distance to
    it, part ``term`` the ``top`` terms that the source uses more than the
    language as a whole.  A language keeps the terms that ``min_docs`` of its
    documents have.  Nulls count as empty names and texts; a source without
    terms takes part, with the smoothed shares alone.  Repeated rows are
    documents of their own.  An empty table gives an empty one, and other
    columns are left out.  ``keep`` stores an intermediate table.

    The result has a row per two sources of a language, so the table of sources
    is small by nature and may reach the driver and every task.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    term = Window.partitionBy("lang", "term")
    kept = keep(term_counts(docs)
                .withColumn("held", F.sum("docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
                .withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
                .where(F.col("held") >= min_docs).drop("docs", "held"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    lang = Window.partitionBy("lang")
    groups = keep(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
                  .select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"),
                          F.sum("firsts").over(lang).alias("kept"),
                          (F.row_number().over(lang.orderBy("source")) - 1).cast("long").alias("number"))
                  .withColumn("absent", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept")))))
    shares = (kept.join(F.broadcast(groups), ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"), F.col("kept"))))

    absent: dict[str, list[int]] = {}
    for row in groups.where("kept > 0").orderBy("lang", "number").collect():
        absent.setdefault(row.lang, []).append(row.absent)
    half = differences(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("own"))
                       .select("lang", "own.number", "own.p"), absent)
    both = half.union(half.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = groups.select("lang", "source", F.col("number").alias("a"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = (names.join(others, "lang").where("a != b").join(both, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    q = share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    terms = (shares.withColumn("q", q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(terms.withColumn("rank", place).where(F.col("rank") <= top))
