"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces; everything else is
packed by best fit in bulk-synchronous rounds.  Pieces of one length are
interchangeable, and so are sequences with the same room left, so the rounds
run over counted lengths, of which there are at most ``capacity``.  Each round
takes the longest length still open, sweeps to its successor among the gaps
(the smallest one it fits), resolves pieces that want the same gap by rank,
updates the gaps and repeats.  The outcome is a short table that says which
ranks of a length go where; Spark ranks the pieces and deals them out with one
shuffle, whatever the number of rounds.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm import wordcodes

CACHED_WORDS = 60_000
RANK_BUCKETS = 64
# The split pattern that byte-level vocabularies of this kind are made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space that can change how a later space is read; such texts are encoded as one.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WIDE_SPACE = rf"{SPACE}{{3}}|{SPACE}{{2}}\z"


class ByteVocabulary:
    """A byte-level vocabulary file, with the tokens of recent words."""

    def __init__(self, path: str):
        from estatelens.llm.bpe import byte_alphabet

        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        ranks = {bytes(byte_of[c] for c in text): token
                 for text, token in self.whole.get_vocab(with_added_tokens=False).items() if text not in special}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = special
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of the texts and all their tokens, in order.

        A text is cut before its spaces, where tokens never cross, and each
        distinct word is encoded once.
        """
        hard = pc.match_substring_regex(texts, WIDE_SPACE)
        for mark in self.special:
            hard = pc.or_(hard, pc.match_substring(texts, mark))
        hard = hard.to_numpy(zero_copy_only=False)
        words, offsets, distinct = wordcodes.coded(pc.split_pattern(texts, " "))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, plain = self.known, self.words.encode_ordinary
        encoded = []
        for word in distinct.to_pylist():
            tokens = known.get(word)
            if tokens is None:
                tokens = known[word] = plain(" " + word)
            encoded.append(tokens)
        first = offsets[:-1]
        openings, opening_codes = np.unique(words[first], return_inverse=True)  # no space before the first word
        encoded += [plain(distinct[int(code)].as_py()) for code in openings]
        words = words.astype(np.int64)
        words[first] = len(distinct) + opening_codes
        if hard.any():
            rows = np.flatnonzero(hard)
            wholes = self.whole.encode_batch_fast(texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)
            empty = len(encoded)
            encoded.append([])
            for row, whole in zip(rows, wholes):
                words[offsets[row]:offsets[row + 1]] = empty
                words[offsets[row]] = len(encoded)
                encoded.append(whole.ids)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        tokens = np.fromiter((t for own in encoded for t in own), np.uint32, int(sizes.sum()))
        return (wordcodes.summed(sizes[words], offsets),
                wordcodes.spread(words, np.cumsum(sizes) - sizes, sizes, tokens))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary at ``path``, kept until the function that uses it is done."""
    return ByteVocabulary(path)


def token_pieces(text: Column, path: str, end_token: int, capacity: int) -> Column:
    """Each text's tokens and ``end_token``, cut into pieces of at most ``capacity`` tokens.

    Returns an array of binaries, each holding little-endian unsigned 32-bit
    ids.  Only a text's first piece can be shorter than ``capacity``.  Null and
    empty texts give one piece with the end token alone.
    """
    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(path)
        for batch in batches:
            done = []
            for texts in wordcodes.slices(wordcodes.plain(batch)):
                sizes, tokens = words.encode(texts)
                ends = np.cumsum(sizes)
                tokens = np.insert(tokens, ends, end_token).astype("<u4")
                sizes = sizes + 1
                starts = np.cumsum(sizes) - sizes
                counts = -(-sizes // capacity)
                last = np.cumsum(counts)
                piece = np.arange(last[-1]) - np.repeat(last - counts, counts)
                lengths = np.full(len(piece), capacity)
                lengths[last - counts] = sizes - (counts - 1) * capacity
                cuts = np.concatenate(([0], np.cumsum(lengths))) * 4
                data = pa.Array.from_buffers(pa.binary(), len(piece), [
                    None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(tokens)])
                done.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], last)), pa.int32()), data))
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.binary()))
        del words
        vocabulary.cache_clear()  # quick to load again, but idle workers would each keep it
        wordcodes.release_memory()

    return pieces(text)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Deal counted lengths into sequences, the longest first, each into the smallest gap that takes it.

    Returns (length, first rank, end rank, pieces per sequence, first
    sequence, offset) rows: from ``first rank`` on, each run of ``pieces per
    sequence`` ranks fills the next sequence from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, number of sequences)
    rooms: list[int] = []
    opened, deals = 0, []

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                insort(rooms, room)
            gaps.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = min(room // length, left)
            used = min(number, left // each)
            deals.append((length, rank, rank + used * each, each, first, capacity - room))
            leave(room - each * length, first, used)
            leave(room, first + used, number - used)
            rank, left = rank + used * each, left - used * each
    return deals


def pack(pieces: DataFrame, key: list[str], capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of 1 to ``capacity`` tokens.

    ``key`` columns tell pieces apart.  ``pieces`` is read several times, so
    it should be a stored table.  Rows that are equal in all columns are packed
    as separate pieces; an empty table stays empty.  A length that fills many
    sequences is ranked in buckets, so that no task gets all its pieces.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(RANK_BUCKETS)))
    sizes = bucketed.groupBy(F.col(length).alias("_length"), "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"), "_n")
    # at most capacity * RANK_BUCKETS short rows
    totals = {r[0]: r[1] for r in firsts.groupBy("_length").agg(F.sum("_n")).collect()}
    columns = ["_length", "_from", "_to", "_each", "_sequence", "_offset"]
    rows = np.array(best_fit(totals, capacity) or [(0,) * 6], np.int64)
    # from an Arrow table, as a list of rows would start more Python workers on the executors
    deals = spark.createDataFrame(pa.table(list(rows.T), columns))
    order = Window.partitionBy(length, "_bucket").orderBy(*key)
    ranked = (bucketed.withColumn("_row", F.row_number().over(order))
              .join(firsts.drop("_n"), (F.col(length) == F.col("_length")) & (bucketed["_bucket"] == firsts["_bucket"]))
              .withColumn("_rank", F.col("_first") + F.col("_row") - 1)
              .select(*pieces.columns, "_rank"))
    turn = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(deals), (F.col(length) == F.col("_length"))
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + turn % F.col("_each") * F.col(length)).alias("offset")))
