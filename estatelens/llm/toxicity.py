"""Toxicity from a support vector machine on a subsequence string kernel.

Two words are alike if they share letter triples in order, even with other
letters in between; each skipped letter costs a factor.  So an insult with
inserted or dropped letters stays close to the plain one.  The machine compares
a word with a set of landmark words (the Nyström method), of which only triples
that some landmark has need a look, and each distinct word is scored once.

A text of any length is as toxic as its worst word.  Punctuation inside a word
is dropped, and runs of single letters are read as one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm import sampling, wordcodes

ALPHABET = 64
REACH = 3  # the next letter of a triple is at most this far on
DECAY = 0.6
SHARPNESS = 10.0  # how fast likeness falls with the distance of two words
NEAR = 0.75  # words with a lower cosine have nothing in common
LANDMARKS = 200
BLOCK = 1000  # words compared at a time
DOCUMENTS = 3000  # sampled per label
WORDS = 15_000  # sampled harmless words
TOXIC_WORDS = 1500
OPENINGS = (4, 5, 6, 7)  # letters
FEWEST = 5  # toxic texts that an opening must be in to teach anything
TELLING = 24.0  # lowest log-likelihood ratio of a telling opening; chance alone gives it to one in a million
TELLING_RATIO = 10  # toxic texts have a telling opening so many times as often as harmless ones
SPELLED = 4  # so many single letters in a row are a word
LOWEST = -50.0
SLOPE = 4.0  # from a word's margin to the chance that it is toxic
CACHED_WORDS = 500_000

STEPS = [(a, b, DECAY ** (a + b)) for a in range(1, REACH + 1) for b in range(1, REACH + 1)]
BORDER = "^^"  # frames each word, so that its first and last letters count as such
LETTER = np.array([(ord(chr(p).lower()[0]) * 7 % (ALPHABET - 2) + 1) if chr(p).isalpha() else 0 for p in range(65536)], np.int64)
LETTER[ord(BORDER[0])] = ALPHABET - 1


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lower-case words of each text without punctuation, and the words spelled in single letters."""
    codes, offsets, distinct = wordcodes.coded(pc.ascii_split_whitespace(pc.utf8_lower(texts)))
    clean = pc.replace_substring_regex(distinct, r"[^\p{L}\p{N}]+", "")
    single = np.append(pc.equal(pc.utf8_length(clean), 1).to_numpy(zero_copy_only=False)[codes], False)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], single.astype(np.int8)))))
    runs = edges.reshape(-1, 2)
    extra = []
    for start, stop in runs[np.diff(runs, axis=1)[:, 0] >= SPELLED]:
        # a run ends with its text
        cuts = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, stop, "left")]
        for a, b in zip([start, *cuts], [*cuts, stop]):
            if b - a >= SPELLED:
                extra.append((a, "".join(clean.take(pa.array(codes[a:b])).to_pylist())))
    if extra:
        codes = codes.copy()
        codes[[a for a, _ in extra]] = len(clean) + np.arange(len(extra))  # takes the place of its first letter
        clean = pa.concat_arrays([clean, pa.array([w for _, w in extra], clean.type)])
    return codes, offsets, clean


def triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: the words' indices, their letter triples, and the triples' weight."""
    gap = BORDER + "\n" * (2 * REACH)
    points = np.frombuffer((BORDER + (gap + BORDER).join([*words, ""])).encode("utf-32-le", "replace"), np.uint32)
    letters = LETTER[np.minimum(points, 65535)]
    letters = np.append(letters, np.zeros(2 * REACH, np.int64))
    owner = np.append(np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + len(gap) + len(BORDER)),
                      np.zeros(2 * REACH + len(BORDER), np.int64))
    size = len(letters) - 2 * REACH
    for a, b, weight in STEPS:
        first, second, third = letters[:size], letters[a:size + a], letters[a + b:size + a + b]
        full = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
        yield owner[full], (first[full] * ALPHABET + second[full]) * ALPHABET + third[full], weight


@dataclass(frozen=True)
class Landmarks:
    """Words to compare with: which triples they have, and each triple's weight per word."""

    index: np.ndarray
    rows: np.ndarray
    leading: int

    @staticmethod
    def of(words: list[str], leading: int | None = None) -> Landmarks:
        """Only words that may be near one of the first ``leading`` landmarks are compared at all."""
        found = list(triples(words))
        codes = np.unique(np.concatenate([codes for _, codes, _ in found]))
        index = np.zeros(ALPHABET ** 3, np.int32)
        index[codes] = np.arange(1, len(codes) + 1)
        rows = np.zeros((len(codes) + 1, len(words)), np.float32)
        for owner, codes, weight in found:
            np.add.at(rows, (index[codes], owner), weight)
        return Landmarks(index, rows / np.maximum(np.linalg.norm(rows, axis=0), 1e-6), leading or len(words))

    def likeness(self, words: list[str]) -> np.ndarray:
        """From 0 to 1 for each word (row) and landmark (column); 1 for the same word."""
        blocks = [self._likeness(words[i:i + BLOCK]) for i in range(0, len(words), BLOCK)]
        return np.concatenate(blocks) if blocks else np.zeros((0, self.rows.shape[1]), np.float32)

    def _likeness(self, words: list[str]) -> np.ndarray:
        """Words that can't come near any landmark, by their best triples alone, have no likeness."""
        likeness = np.zeros((len(words), self.rows.shape[1]), np.float32)
        best, most, norms = self.rows[:, :self.leading].max(axis=1), np.zeros(len(words)), np.zeros(len(words))
        for owner, codes, weight in triples(words):
            most += np.bincount(owner, weight * best[self.index[codes]], len(words))
            norms += weight ** 2 * np.bincount(owner, minlength=len(words))
        near = np.flatnonzero(most >= NEAR * np.sqrt(norms) + 1e-12)
        if not len(near):
            return likeness
        found = list(triples([words[i] for i in near]))
        owner = np.concatenate([owner for owner, _, _ in found])
        codes = np.concatenate([codes for _, codes, _ in found])
        weights = np.repeat([weight for _, _, weight in found], [len(own) for own, _, _ in found])
        cells, places = np.unique(owner * ALPHABET ** 3 + codes, return_inverse=True)
        weights = np.bincount(places, weights)  # a triple that a word has twice counts double
        owner, codes = cells // ALPHABET ** 3, cells % ALPHABET ** 3
        norms = np.sqrt(np.bincount(owner, weights ** 2, len(near)))
        at = self.index[codes]
        owner, at, weights = owner[at > 0], at[at > 0], weights[at > 0].astype(np.float32)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        shared = np.add.reduceat(self.rows[at] * weights[:, None], starts, axis=0)
        cosine = shared / norms[owner[starts], None]
        likeness[near[owner[starts]]] = np.where(cosine >= NEAR, np.exp(SHARPNESS * (cosine - 1)), 0)
        return likeness


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks with their weights, the machine's offset, and words known to be harmless though they look like insults."""

    marks: Landmarks
    weights: np.ndarray
    offset: float
    harmless: frozenset[str] = frozenset()

    def words(self, words: list[str]) -> np.ndarray:
        """The margin of each word; under three letters nothing is an insult."""
        margins = self.marks.likeness(words) @ self.weights + self.offset
        return np.where(np.fromiter((len(w) < 3 or w in self.harmless for w in words), bool, len(words)), LOWEST, margins)

    def margins(self, texts: pa.Array, known: dict[str, float]) -> np.ndarray:
        """The margin of each text's worst word; very low without words.  ``known`` keeps the margins of recent words."""
        codes, offsets, distinct = units(texts)
        words = distinct.to_pylist()
        if len(known) > CACHED_WORDS:
            known.clear()
        new = [word for word in words if word not in known]
        known.update(zip(new, self.words(new).tolist()))
        own = np.array([known[word] for word in words])
        if len(offsets) < 2:
            return np.zeros(0)
        worst = np.maximum.reduceat(np.append(own[codes], LOWEST), offsets[:-1])
        return np.where(np.diff(offsets) == 0, LOWEST, worst)

    def margin(self, text: Column) -> Column:
        model = self

        @F.arrow_udf("double")
        def worst(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known: dict[str, float] = {}
            for batch in batches:
                done = [model.margins(part, known) for part in wordcodes.slices(wordcodes.plain(batch))]
                yield pa.array(np.concatenate([np.zeros(0), *done]))

        return worst(text)

    def probability(self, text: Column) -> Column:
        """The chance that a whole text is toxic; null counts as empty."""
        return 1 / (1 + F.exp(-SLOPE * self.margin(text)))


def separate(features: np.ndarray, signs: np.ndarray, cost: float = 30.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton's method; both classes weigh the same."""
    table = np.column_stack([features, np.ones(len(features))])
    weight = np.where(signs > 0, 1 / max((signs > 0).sum(), 1), 1 / max((signs < 0).sum(), 1)) * cost * 100
    solution, ridge = np.zeros(table.shape[1]), np.eye(table.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(table), bool)
    for _ in range(rounds):
        own = table[active] * weight[active, None]
        solution = np.linalg.solve(ridge + own.T @ table[active], own.T @ signs[active])
        now = signs * (table @ solution) < 1
        if (now == active).all():
            break
        active = now
    return solution[:-1], float(solution[-1])


def spaced(words: list[str], number: int) -> list[str]:
    """Words that lie far apart, so that every other one is near some of them."""
    chosen = [0]
    nearest = Landmarks.of(words[:1]).likeness(words)[:, 0]
    while len(chosen) < min(number, len(words)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, Landmarks.of([words[chosen[-1]]]).likeness(words)[:, 0])
        nearest[chosen] = np.inf
    return [words[i] for i in chosen]


def machine(toxic: list[str], harmless: list[str]) -> ToxicityModel:
    """Fit the machine on words; half of the landmarks are toxic, half are the harmless words most like them."""
    marks = spaced(toxic, LANDMARKS // 2)
    leading = len(marks)
    close = Landmarks.of(marks).likeness(harmless).max(axis=1)
    marks += [harmless[i] for i in np.argsort(-close, kind="stable")[:LANDMARKS // 2]]
    landmarks = Landmarks.of(marks, leading)
    among = landmarks.likeness(marks)
    values, vectors = np.linalg.eigh((among + among.T).astype(float) / 2)
    kept = values > 0.02
    mapping = vectors[:, kept] / np.sqrt(values[kept])
    signs = np.repeat([1.0, -1.0], [len(toxic), len(harmless)])
    solution, offset = separate(landmarks.likeness(toxic + harmless) @ mapping, signs)
    return ToxicityModel(landmarks, mapping @ solution, offset)


def kinship(codes: np.ndarray, offsets: np.ndarray, distinct: pa.Array) -> np.ndarray:
    """A number per text that copies share, and edited copies as likely as they share word pairs: the pairs' smallest hash."""
    hashes = pd.util.hash_array(np.array(distinct.to_pylist(), object), categorize=False)[codes]
    following = np.append(hashes[1:], np.uint64(0))
    sizes = np.diff(offsets)
    following[offsets[1:][sizes > 0] - 1] = 0
    pairs = (hashes ^ (following >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    lowest = np.zeros(len(sizes), np.uint64)
    if len(pairs):
        lowest[sizes > 0] = np.minimum.reduceat(pairs, offsets[:-1][sizes > 0])
    return lowest.view(np.int64)


def toxic_words(uses: DataFrame, words: DataFrame, toxic_texts: int, harmless_texts: int) -> DataFrame:
    """Pick the words that belong to toxic texts, by how many texts of each kind have them.

    ``uses`` has a row (word, kin, label) per word and text, ``words`` the totals
    (word, toxic, harmless).  Insults take endings, so openings and whole words
    are tested, by the log-likelihood ratio against one that both kinds of text
    have equally often.  A word that is itself common in harmless texts is not
    picked, whatever its opening.
    """
    openings = F.explode(F.array_distinct(F.array(*[F.substring("word", 1, n) for n in OPENINGS], F.col("word"))))
    ratio = lambda harmless: F.col("toxic") * harmless_texts >= TELLING_RATIO * toxic_texts * F.col(harmless)
    parts = words.where("length(word) >= 3").select("word", "toxic", "harmless", openings.alias("opening"))
    # no opening is in fewer harmless texts than one of its words, so this leaves out none that could pass
    possible = (parts.groupBy("opening").agg(F.sum("toxic").alias("toxic"), F.max("harmless").alias("harmless"))
                .where((F.col("toxic") >= FEWEST) & ratio("harmless")).select("opening"))
    forms = parts.join(possible, "opening").select("word", "opening")
    counts = (uses.join(forms, "word").select("opening", "kin", "label").distinct().groupBy("opening")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("harmless")))
    share = toxic_texts / max(toxic_texts + harmless_texts, 1)
    total = F.col("toxic") + F.col("harmless")
    surprise = lambda n, part: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (total * part))).otherwise(0.0)
    telling = counts.where((F.col("toxic") >= FEWEST) & ratio("harmless")
                           & (2 * (surprise("toxic", share) + surprise("harmless", 1 - share)) >= TELLING))
    return parts.where(ratio("harmless")).join(telling.select("opening"), "opening").select("word").distinct()


def fit(texts: DataFrame, labels: DataFrame, store, documents: int = DOCUMENTS, insults: int = TOXIC_WORDS,
        harmless_words: int = WORDS) -> ToxicityModel:
    """Fit on texts (key, text) whose key has a label 0 or 1 in (key, label).

    At most ``documents`` texts per label are used, chosen by a hash of ``key``,
    and of their words at most ``insults`` toxic and ``harmless_words`` harmless
    ones, and a third more of those that look like insults. A word counts once
    per text, and copies of a text count as one, as mostly do edited ones. The
    machine is fitted twice, the second time with the harmless words that the
    first one took for toxic; those that several harmless texts have never count
    as insults. Without toxic or without harmless texts every score is 0.
    ``store`` writes a table to shared storage and returns the copy.
    """
    chosen = sampling.drawn(labels.where("label is not null").select("key", "label").distinct(), "label", documents).drop("turn")
    sample = store(texts.join(F.broadcast(chosen), "key").select("label", "text"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled = batch.column(0).to_numpy(zero_copy_only=False)
            start = 0
            for part in wordcodes.slices(wordcodes.plain(batch.column(1))):
                codes, offsets, distinct = units(part)
                owner = np.repeat(np.arange(len(part)), np.diff(offsets))
                uses = np.unique(np.column_stack([codes, kinship(codes, offsets, distinct)[owner], labelled[start + owner]])
                                 .astype(np.int64), axis=0)
                start += len(part)
                yield pa.record_batch({"word": distinct.take(pa.array(uses[:, 0])).cast(pa.string()),
                                       "kin": uses[:, 1], "label": uses[:, 2]})

    uses = store(sample.mapInArrow(listed, "word string, kin long, label long").distinct())
    words = store(uses.groupBy("word")
                  .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("harmless")))
    number = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    picked = store(toxic_words(uses, words, number.get(1, 0), number.get(0, 0)))
    toxic = [r.word for r in picked.orderBy(F.xxhash64("word")).limit(insults).collect()]
    others = words.where("harmless > 0 and length(word) > 0").join(picked, "word", "left_anti")
    harmless = [r.word for r in others.orderBy(F.xxhash64("word")).limit(harmless_words).collect()]
    if not toxic or not harmless:
        return ToxicityModel(Landmarks.of(["-"]), np.zeros(1), LOWEST)
    model = machine(toxic, harmless)
    mistaken = (others.select("word", "toxic", "harmless", model.margin(F.col("word")).alias("margin"))
                .orderBy(F.desc("margin"), "word").limit(harmless_words // 3).collect())
    # one harmless text may hold a misspelt insult, several hardly do
    known = frozenset(r.word for r in mistaken if r.harmless > 1 and r.toxic * number[0] < TELLING_RATIO * number[1] * r.harmless)
    return replace(machine(toxic, harmless + [r.word for r in mistaken]), harmless=known)
