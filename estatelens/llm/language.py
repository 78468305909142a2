"""Language identification by the nearest of several centroids per language.

A text is a vector of letter n-gram counts, weighted by how few training texts
hold each n-gram and scaled to length 1.  The vectors of a language are
clustered, since one language covers several kinds of text.  A text gets the
language of the centroid with the highest cosine, and is rejected if it is
clearly farther from it than labelled texts of about its length, which the
centroids were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm import sampling, wordcodes

FEATURES = 2048
ROWS = 256  # texts in one dense block
PER_LANGUAGE = 300  # texts that the centroids of a language are fitted on
CENTROIDS = 4
FLOOR = 0.8  # a text is rejected below this part of the lowest cosine seen near its centroid at its length
LEVELS = 12  # lengths, by the power of two of the number of different n-grams
FEW = 20  # with fewer texts of a length a centroid has no lowest cosine of its own
BEGINNINGS = (8, 16, 32, 64, 128, 256, 512, 1024)  # characters; they stand for shorter texts
UNDETERMINED = "und"


def _letter_codes() -> np.ndarray:
    """Per code point of the basic plane: itself in lower case if it is a letter, else 0."""
    codes = np.zeros(65536, np.uint32)
    for point in range(65536):
        char = chr(point)
        if char.isalpha():
            codes[point] = ord(char.lower()[0]) & 0xFFFF
    return codes


LETTERS = _letter_codes()


def counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Dense blocks of hashed counts of letter pairs and triples, one row per text.

    Everything but letters counts as a gap between words.  Each text has a gap
    of its own at both ends, so no n-gram reaches into the next text.
    """
    for start in range(0, len(texts), ROWS):
        block = texts.slice(start, ROWS).to_pylist()
        points = np.frombuffer(f"\n{'\n\n'.join(block)}\n".encode("utf-32-le", "replace"), np.uint32)
        letters = LETTERS[np.minimum(points, 65535)]
        beyond = points > 65535
        if beyond.any():
            distinct, codes = np.unique(points[beyond], return_inverse=True)
            letters[beyond] = np.array([ord(chr(p).lower()[0]) if chr(p).isalpha() else 0 for p in distinct], np.uint32)[codes]
        sizes = np.fromiter(map(len, block), np.int64, len(block)) + 2
        rows = np.repeat(np.arange(len(block), dtype=np.uint32) * FEATURES, sizes)
        pairs = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
        triples = pairs + letters[2:] * np.uint32(0xC2B2AE3D)
        found = np.zeros(len(block) * FEATURES)
        for codes, used in ((pairs, letters[:-2] | letters[1:-1]), (triples, letters[1:-1])):
            cells = (codes ^ (codes >> 15)) * np.uint32(0x2C1B3C6D) >> 21
            found += np.bincount((rows[:-2] + cells)[used > 0], minlength=len(found))
        yield found.reshape(len(block), FEATURES)


def weighted(block: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; a text without letters stays 0."""
    vectors = np.log1p(block) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Up to ``number`` centroids of length 1, started from texts that lie far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(number, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c
                         for k, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, the n-gram weights, and the lowest cosine accepted per centroid and length."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's nearest centroid, its cosine, and its length; without letters the centroid is one past the last."""
        best, score, level = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0, int)]
        for block in counts(texts):
            cosines = weighted(block, self.idf) @ self.centroids.T
            different = (block > 0).sum(axis=1)
            best.append(np.where(different == 0, len(self.languages), cosines.argmax(axis=1)))
            score.append(np.where(different == 0, 0, np.clip(cosines.max(axis=1), 0, 1)))
            level.append(np.log2(np.maximum(different, 1)).astype(int))
        return np.concatenate(best), np.concatenate(score), np.concatenate(level)

    def predict(self, text: Column) -> Column:
        """A struct (lang_pred, score, accepted) for each text.

        ``score`` is the cosine to the nearest centroid, from 0 to 1.  A text
        that is null or has no letters is ``und``, scores 0 and is rejected.
        """
        model = self

        @F.pandas_udf("lang_pred string, score double, accepted boolean")
        def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            names = np.array([*model.languages, UNDETERMINED], dtype=object)
            for batch in batches:
                parts = [model.places(texts) for texts in wordcodes.slices(wordcodes.plain(pa.array(batch, pa.large_string())))]
                best, score, level = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, int),) * 3
                floors = np.vstack([model.floors, np.full(LEVELS, 2)])
                yield pd.DataFrame({"lang_pred": names[best], "score": score, "accepted": score >= floors[best, level]})
            wordcodes.release_memory()

        # else a filter on the result would run the function a second time, in further Python workers
        return nearest.asNondeterministic()(text)


def lowest(model: LanguageModel, texts: DataFrame) -> np.ndarray:
    """The lowest cosine to accept per centroid and length, from known texts (text) and their beginnings."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wordcodes.slices(wordcodes.plain(batch.column(0))):
                best, score, level = model.places(part)
                yield pa.record_batch({"centroid": best, "level": level, "score": score})
        wordcodes.release_memory()

    cut = F.explode(F.array(*[F.substring("text", 1, n) for n in BEGINNINGS], F.col("text")))
    seen = (texts.select(cut.alias("text")).mapInArrow(measured, "centroid long, level long, score double")
            .groupBy("centroid", "level").agg(F.min("score").alias("score"), F.count("*").alias("n")).collect())
    floors = np.zeros((len(model.languages), LEVELS))
    for level in range(LEVELS):
        own = [row for row in seen if row.level == level and row.centroid < len(floors)]
        if sum(row.n for row in own) >= FEW:
            floors[:, level] = FLOOR * min(row.score for row in own)
        elif level:
            floors[:, level] = floors[:, level - 1]
        for row in own:
            if row.n >= FEW:
                floors[row.centroid, level] = FLOOR * row.score
    return floors


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on rows (key, text, lang); rows without text or lang teach nothing.

    N-gram weights count every row.  Centroids are fitted on at most
    ``per_language`` texts of each language, chosen by a hash of ``key``; half as
    many others show how far from them a text may lie.
    """
    rows = labelled.where("text is not null and lang is not null")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for texts in wordcodes.slices(wordcodes.plain(batch.column(0))):
                for block in counts(texts):
                    held += (block > 0).sum(axis=0)
                    number += len(block)
        yield pa.record_batch({"feature": np.arange(FEATURES + 1), "n": np.append(held, number)})
        wordcodes.release_memory()

    totals = (rows.select("text").mapInArrow(holders, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"])
    held = totals.reindex(range(FEATURES + 1), fill_value=0).to_numpy()
    idf = np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1

    @F.arrow_udf("array<float>")
    def vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = [weighted(block, idf) for block in counts(wordcodes.plain(texts))]
            yield pa.array(list(np.concatenate(blocks).astype(np.float32)) if blocks else [], pa.list_(pa.float32()))
        wordcodes.release_memory()

    drawn = sampling.drawn(rows.select("key", "lang"), "lang", per_language * 3 // 2)
    chosen = drawn.groupBy("key").agg((F.min("turn") % 3 == 0).alias("_other"))
    texts = rows.join(F.broadcast(chosen), "key")
    sample = texts.where("not _other").select("key", "lang", vector("text").alias("vector")).toPandas().sort_values(["lang", "key"])
    languages, found = [], []
    for lang, own in sample.groupby("lang", sort=True):
        vectors = np.stack(own["vector"].to_numpy())
        vectors = vectors[vectors.any(axis=1)]
        if len(vectors):
            means = clustered(vectors, centroids)
            languages += [lang] * len(means)
            found.append(means)
    if not found:
        return LanguageModel([UNDETERMINED], np.zeros((1, FEATURES)), idf, np.full((1, LEVELS), 2.0))
    model = LanguageModel(languages, np.concatenate(found), idf, np.zeros((len(languages), LEVELS)))
    return replace(model, floors=lowest(model, texts.where("_other").select("text")))
