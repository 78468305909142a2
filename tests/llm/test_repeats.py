"""Runs of repeated words against a plain version, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from estatelens.llm import repeats
from estatelens.llm.queries import prepare, repeated_runs


def plain_runs(words, min_words, min_repeats):
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            size = stop - start + period
            smaller = any(all(words[start + k] == words[start + k + p] for k in range(size - p)) for p in range(1, period))
            if stop > start and size >= max(min_words, min_repeats * period) and not smaller:
                runs.append((start, size, period))
            start = max(stop, start + 1)
    return sorted(runs)


def made_up_words(rng):
    words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(50))]
    part = [rng.choice("abcdef") for _ in range(rng.randint(1, 12))]
    place = rng.randrange(len(words) + 1)
    return words[:place] + (part * 9)[:rng.randrange(80)] + words[place:]


@pytest.mark.parametrize("limits", [(2, 2), (5, 4), (24, 3)])
def test_runs_equal_the_plain_version(limits):
    rng = random.Random(limits[0])
    for _ in range(400):
        words = made_up_words(rng)
        assert repeats.find_runs([ord(w) for w in words], *limits) == plain_runs(words, *limits)


def test_whole_texts_in_one_batch(spark):
    prepare(spark)
    rng = random.Random(8)
    spaces = [" ", "  ", "\n", "\t \r", "\x0b"]
    texts = [None, "", " \n ", "one", "é " * 24, "é " * 23, "\x85 \xa0 " * 12, "ab" * 30_000 + " ab" * 2_000,
             "x " * 20, "x " * 20]  # neighbours must not join
    texts += ["".join(w + rng.choice(spaces) for w in [""] * rng.randrange(2) + made_up_words(rng)) for _ in range(300)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, start long").coalesce(1)
    rows = docs.select("start", repeats.collapse(F.col("text")).alias("found")).select("start", "found.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.start] or "")
        runs = plain_runs(words, 24, 3)
        gone = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_most_repeated_run_is_reported(spark):
    texts = ["a " * 30 + "b c " * 40, "a " * 30 + "z " + "b " * 30, "b c " * 20 + "z " + "b " * 30, "nothing here", None]
    rows = repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [
        (2, 30, 80, 2, 40000), (2, 0, 30, 1, 30000), (2, 41, 30, 1, 30000), (0, None, None, None, None), (0, None, None, None, None)]
    assert repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
