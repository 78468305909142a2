"""Document quality from gradient-boosted trees over document statistics.

The statistics are counts that numpy takes from a whole batch at once.  Trees
are grown on histograms of binned statistics and stored as flat arrays, one
row per tree with the children of node i at 2i+1 and 2i+2, so that a batch
moves down all trees in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm import wordcodes

MAX_ROWS = 20_000  # labelled texts that the trees are grown on
TREES, DEPTH, BINS = 60, 4, 48
RATE, SMOOTHING, LEAST = 0.2, 1.0, 5.0

CLASSES = ("upper", "lower", "digit", "space", "newline", "stop", "bracket", "symbol", "other")


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, CLASSES.index("other"), np.int64)
    for byte in range(128):
        char = chr(byte)
        kinds[byte] = CLASSES.index(
            "upper" if char.isupper() else "lower" if char.islower() else "digit" if char.isdigit()
            else "newline" if char in "\r\n" else "space" if char in " \t" else "stop" if char in ".,;:?'\"-"
            else "bracket" if char in "()[]{}<>/\\=_" else "symbol")
    return kinds


BYTE_CLASSES = _byte_classes()


def _repeats(rows: np.ndarray, codes: np.ndarray, distinct: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: how many different codes it has, and how often its most frequent one occurs."""
    keys, times = np.unique(rows * max(distinct, 1) + codes, return_counts=True)
    owners = keys // max(distinct, 1)
    most = np.zeros(number)
    np.maximum.at(most, owners, times)
    return np.bincount(owners, minlength=number).astype(float), most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of document statistics per text; an empty text has only zeros."""
    number = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = texts.slice(0, 1).offset
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[start:start + number + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    rows = np.repeat(np.arange(number) * len(CLASSES), sizes)
    kinds = np.bincount(rows + BYTE_CLASSES[data], minlength=number * len(CLASSES)).reshape(number, -1)
    size = np.maximum(sizes, 1)

    codes, offsets, distinct = wordcodes.coded(pc.ascii_split_whitespace(texts))
    words = np.diff(offsets)
    owner = np.repeat(np.arange(number), words)
    lengths = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes]
    different, most = _repeats(owner, codes, len(distinct), number)
    same = np.zeros(len(codes), np.int64)
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    many = np.maximum(words, 1)

    line_codes, line_offsets, lines = wordcodes.coded(pc.split_pattern(texts, "\n"))
    line_counts = np.diff(line_offsets)
    line_owner = np.repeat(np.arange(number), line_counts)
    line_different, _ = _repeats(line_owner, line_codes, len(lines), number)
    return np.column_stack([
        np.log1p(sizes), *(kinds / size[:, None]).T, np.log1p(words),
        wordcodes.summed(lengths, offsets) / many,
        wordcodes.summed((lengths == 1).astype(np.int64), offsets) / many,
        wordcodes.summed((lengths > 20).astype(np.int64), offsets) / many,
        different / many, most / many, wordcodes.summed(same, offsets) / many,
        line_different / np.maximum(line_counts, 1), words / np.maximum(line_counts, 1),
    ]).astype(np.float32) * (sizes > 0)[:, None]


@dataclass(frozen=True)
class Forest:
    """Trees as flat arrays: split statistic and threshold per inner node, value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def margin(self, table: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.features))
        at = np.zeros((len(table), len(trees)), np.int64)
        lines = np.arange(len(table))[:, None]
        for _ in range(DEPTH):
            at = 2 * at + 1 + (table[lines, self.features[trees, at]] > self.thresholds[trees, at])
        return self.base + self.leaves[trees, at - (2 ** DEPTH - 1)].sum(axis=1)

    def probability(self, text: Column) -> Column:
        """The chance of label 1 for each whole text; null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                done = [model.margin(statistics(texts)) for texts in wordcodes.slices(wordcodes.plain(batch))]
                yield pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *done]))))
            wordcodes.release_memory()

        return score(text)


def grow(table: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the logistic loss; with one class or no rows the trees stay flat."""
    number, width = len(table), table.shape[1]
    inner = 2 ** DEPTH - 1
    rate = (labels.sum() + 0.5) / (number + 1)
    base = float(np.log(rate / (1 - rate)))
    features = np.zeros((TREES, inner), np.int64)
    thresholds = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    if number == 0 or labels.min() == labels.max():
        return Forest(features, thresholds, leaves, base)
    edges = np.quantile(table, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)  # BINS - 1 borders
    binned = np.stack([np.searchsorted(edges[:, f], table[:, f], side="left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * BINS
    margin = np.full(number, base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = chance - labels, chance * (1 - chance)
        at = np.zeros(number, np.int64)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            spots = ((at - first)[:, None] * (width * BINS) + cells).ravel()
            shape = nodes, width, BINS
            g, h = (np.bincount(spots, np.repeat(x, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
                    for x in (slope, curve))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = (g ** 2 / (h + SMOOTHING) + (all_g - g) ** 2 / (all_h - h + SMOOTHING) - all_g ** 2 / (all_h + SMOOTHING))
            gain[(h < LEAST / 4) | (all_h - h < LEAST / 4)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-6
            own = slice(first, first + nodes)
            features[tree, own] = best // BINS
            thresholds[tree, own] = np.where(useful, edges[np.minimum(best % BINS, BINS - 2), best // BINS], np.inf)
            at = 2 * at + 1 + (table[np.arange(number), features[tree, at]] > thresholds[tree, at])
        leaf = at - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        leaves[tree] = -RATE * g / (h + SMOOTHING)
        margin += leaves[tree, leaf]
    return Forest(features, thresholds, leaves, base)


def fit(texts: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Forest:
    """Grow the trees on rows (key, text) whose key has a label in (key, label).

    At most ``max_rows`` labelled rows are used, chosen by a hash of ``key``.
    """
    chosen = labels.where("label is not null").distinct().orderBy(F.xxhash64("key"), "key").limit(max_rows)

    @F.arrow_udf("array<float>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [statistics(part) for part in wordcodes.slices(wordcodes.plain(batch))]
            yield pa.array(list(np.concatenate(done)) if done else [], pa.list_(pa.float32()))
        wordcodes.release_memory()

    rows = (texts.join(F.broadcast(chosen), "key").select("key", "label", measured("text").alias("statistics"))
            .toPandas().sort_values(["key", "label"]))
    if rows.empty:
        return grow(np.zeros((0, statistics(wordcodes.plain(pa.array([""]))).shape[1])), np.zeros(0))
    return grow(np.stack(rows["statistics"].to_numpy()), rows["label"].to_numpy(float))
