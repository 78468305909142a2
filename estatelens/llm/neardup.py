"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature has CHUNKS chunks of CHUNK positions.  If two signatures differ in
at most CHUNKS * (ERRORS + 1) - 1 positions, some chunk differs in at most
ERRORS of its own (the pigeonhole principle).  So each chunk is listed once for
every choice of positions left out, and documents that share such a key are
compared; every pair within that distance meets.  Pairs at the likeness limit
miss all keys about once in a million.  Every link is confirmed on the full
shingle sets.  Before that an odd sketch rules out most pairs just below the
limit: the bits in which two sketches differ never outnumber the shingles in
which the sets do.

Large groups of copies never turn into all their pairs.  Documents with equal
sets count once.  The rest are first compared with the closest of one member
per key, which connects nearly all; after that just those pairs are left that
are not connected yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm import wordcodes

SHINGLE = 5
CHUNKS, CHUNK, ERRORS = 10, 4, 1
MINIMA = 128  # four bits each of so many minima, to rule out pairs that only share a passage
SKETCHED_BYTES = 2 << 20  # of text at once, as each word takes many times its size while signatures are made
PARITIES = 1024  # bits, each telling whether an odd number of shingles falls on it
TRIED = 6  # members of its keys that a document is compared with first
PERCENT = 75
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(5).integers(1, 2 ** 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of SHINGLE words.

    Words are split at ASCII white space, A to Z in lower case.  A shorter text
    is one run; one without words has none.
    """
    codes, offsets, distinct = wordcodes.coded(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    full = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)[codes]
    offsets = np.concatenate(([0], np.cumsum(full)))[offsets]
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes[full]]

    def runs(words: np.ndarray, size: int) -> np.ndarray:
        number = len(words) - size + 1
        mixed = np.full(max(number, 0), size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ words[i:i + number]) * MIX
            mixed ^= mixed >> np.uint64(29)
        return mixed

    whole = runs(hashes, SHINGLE) if len(hashes) >= SHINGLE else np.zeros(0, np.uint64)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if stop - start >= SHINGLE:
            yield np.unique(whole[start:stop - SHINGLE + 1])
        else:
            yield runs(hashes[start:stop], stop - start) if stop > start else np.zeros(0, np.uint64)


def _chunk_keys(minima: np.ndarray) -> np.ndarray:
    """One key per chunk and position left out: which one it is, and 16 bits of each other position."""
    parts = (minima[:, :CHUNKS * CHUNK] * MIX >> np.uint64(48)).reshape(len(minima), CHUNKS, CHUNK)
    keys = []
    for out in range(CHUNK):
        own = np.broadcast_to(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out), parts.shape[:2])
        for position in range(CHUNK):
            if position != out:
                own = (own << np.uint64(16)) | parts[:, :, position]
        keys.append(own)
    return np.concatenate(keys, axis=1).astype(np.int64)


def _parities(together: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The odd sketch of each set: PARITIES bits as rows of longs."""
    places = (together * MIX >> np.uint64(32)).astype(np.int64) % PARITIES
    places += np.repeat(np.arange(len(sizes)) * PARITIES, sizes)
    odd = np.bincount(places, minlength=len(sizes) * PARITIES).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(sizes), PARITIES), axis=1).view(np.int64)


def sketch(text: Column) -> Column:
    """Size and digests of the shingle set, with its signature's bits and keys and its parities."""
    @F.pandas_udf("size long, digest long, check long, bits array<long>, parities array<long>, keys array<long>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in wordcodes.slices(wordcodes.plain(pa.array(batch, pa.large_string())), SKETCHED_BYTES):
                sets = list(shingle_sets(texts))
                sizes = np.array(list(map(len, sets)))
                filled = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
                starts = np.cumsum([0, *map(len, filled)])[:-1]
                together = np.concatenate(filled)
                minima = np.stack([np.minimum.reduceat(together * factor, starts) for factor in FACTORS], axis=1)
                mixed = (together ^ (together >> np.uint64(31))) * FACTORS[0]
                four = (minima * MIX >> np.uint64(60)).astype(np.uint8)
                low = np.ascontiguousarray(four[:, ::2] << 4 | four[:, 1::2]).view(np.int64)
                rows.append(pd.DataFrame({
                    "size": sizes, "digest": np.add.reduceat(together, starts).view(np.int64),
                    "check": np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts).view(np.int64),
                    "bits": list(low), "parities": list(_parities(together, np.array(list(map(len, filled))))),
                    "keys": list(_chunk_keys(minima))}))
            yield pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(
                columns=["size", "digest", "check", "bits", "parities", "keys"])
        wordcodes.release_memory()

    return sketched(text)


def shingles(text: Column) -> Column:
    """The full shingle set of each text."""
    @F.arrow_udf("array<long>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [s.view(np.int64) for part in wordcodes.slices(wordcodes.plain(texts)) for s in shingle_sets(part)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))
        wordcodes.release_memory()

    return listed(text)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose full shingle sets overlap by PERCENT or more; ``texts`` has (id, text)."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(used, "id").select("id", shingles("text").alias("set"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("right")), "b")
            .select("a", "b", F.size("left").alias("n"), F.size("right").alias("m"),
                    F.size(F.array_intersect("left", "right")).alias("common")))
    return both.where(F.col("common") * 100 >= (F.col("n") + F.col("m") - F.col("common")) * PERCENT).select("a", "b")


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest id that each linked id (a, b) reaches, as (id, component).

    Links are redrawn to ever smaller neighbours, by turns those of larger and
    of smaller ids, until every id points at its component.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        ways = edges.union(edges.select("b", "a"))
        least = ways.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = store(smaller.union(least.select("a", "least")).where("a != b").distinct())


def near_duplicates(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The component of near-duplicates that each document (id, text) belongs to.

    Returns (id, n_shingles, component): the size of its shingle set and the
    smallest id that links reach from it.  Documents without words are alone.
    Ids must be unique.  ``store`` writes a table to shared storage and returns
    the copy.
    """
    sketches = store(docs.select("id", sketch("text").alias("s")).select("id", "s.*"))
    same = ["size", "digest", "check"]
    groups = store(sketches.where("size > 0").groupBy(*same).agg(
        F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("bits", "parities", "keys")]))
    words = [f"bits{i}" for i in range(MINIMA // 16)]
    parities = [f"parities{i}" for i in range(PARITIES // 64)]
    signed = groups.select(F.col("first").alias("id"), "size", *[F.col("bits")[i].alias(w) for i, w in enumerate(words)],
                           *[F.col("parities")[i].alias(w) for i, w in enumerate(parities)])
    listed = groups.select(F.explode("keys").alias("key"), F.col("first").alias("id"))
    # another head in every key, so that members of a large group meet many of each other
    heads = (listed.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "id"), "id")).alias("head"), F.count("*").alias("number"))
             .where("number > 1").select("key", F.col("head.id").alias("head")))
    shared = store(listed.join(heads, "key"))

    def differing(word: str) -> Column:
        """How many of the sixteen groups of four bits differ."""
        bits = F.col(word).bitwiseXOR(F.col(f"{word}_2"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    distance = reduce(Column.__add__, map(differing, words))
    apart_by = reduce(Column.__add__, [F.bit_count(F.col(w).bitwiseXOR(F.col(f"{w}_2"))) for w in parities])
    # linked sets differ in at most this share of their sizes' sum, so the parities rule out no link
    near = ((F.least("size", "size_2") * 100 >= F.greatest("size", "size_2") * PERCENT)
            & (apart_by * (100 + PERCENT) <= (F.col("size") + F.col("size_2")) * (100 - PERCENT)))
    second = signed.select(*[F.col(c).alias(f"{c}_2") for c in signed.columns])

    texts = docs.select("id", "text")
    closest = Window.partitionBy("id").orderBy("distance", "id_2")
    first = store(shared.where("id != head").select("id", F.col("head").alias("id_2")).distinct()
                  .join(signed, "id").join(second, "id_2").where(near).select("id", "id_2", distance.alias("distance"))
                  .withColumn("turn", F.row_number().over(closest)).where(F.col("turn") <= TRIED)
                  .select(F.greatest("id", "id_2").alias("a"), F.least("id", "id_2").alias("b")).distinct())
    links = store(confirmed(first, texts))
    joined = components(links, store)
    placed = store(shared.drop("head").join(joined, "id", "left")
                   .withColumn("component", F.coalesce("component", "id")))
    # in each key, those outside its largest component meet all members of other components
    main = (placed.groupBy("key", "component").count().groupBy("key")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    apart = placed.join(main, "key").join(signed, "id")
    others = apart.where("component != main").select(
        *[F.col(c).alias(f"{c}_2") for c in ("key", "id", "size", "component", *words, *parities)])
    rest = (apart.join(others, (F.col("key") == F.col("key_2")) & (F.col("component") != F.col("component_2"))
                       & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("id_2"))) & near)
            .select(F.greatest("id", "id_2").alias("a"), F.least("id", "id_2").alias("b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    rest = store(rest)
    more = confirmed(rest, texts)
    final = components(links.union(more), store)
    members = groups.select(*same, F.col("first").alias("id")).join(final, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    return (sketches.select("id", *same).join(members, same, "left")
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component")))
