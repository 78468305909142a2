"""Removal of shared lines against a plain version, on made-up documents."""

import random
import re
from collections import defaultdict

import pytest

from estatelens.llm import linededup
from estatelens.llm.queries import prepare
from estatelens.llm.storage import stored


def keep(df):
    return stored(df, "line_dedup_tests")


def plain_version(rows, min_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    gone = lambda k, i: len(k) >= 40 and len(holders[k]) >= min_docs and i < max(holders[k])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not gone(key(line), i)]
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    pool = [f"shared line number {i} " + "x" * rng.randrange(10, 40) for i in range(30)]
    pool += ["É" * 39, "É" * 40, "é" * 40, "k" * 39 + " ", "", "short", " " + "w" * 40]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, pool[0]), (5, "a" * 100_000 + "\n" + pool[0])]
    for i in range(10, 400, 3):
        lines = [rng.choice(pool[:3] if rng.random() < 0.5 else pool) for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(rng.choice([line, line.upper(), f" \t{line}\r"]) if line.isascii() else line for line in lines)))
    return rows + [(400, rows[7][1]), (400, pool[1] + "\n" + pool[1])]  # a repeated id, a line twice in one text


@pytest.mark.parametrize("batches", [1, 9])
def test_shared_lines_stay_in_the_last_document_only(spark, rows, batches):
    prepare(spark)
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, id long, line string")
    found = linededup.without_shared_lines(docs, keep, 5, batches)
    assert sorted(map(tuple, found.collect())) == plain_version(rows, 5)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_common_lines_are_dropped_too(spark, rows, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(linededup, "FEW", 8)
    docs = spark.createDataFrame(rows, "id long, text string")
    assert sorted(map(tuple, linededup.without_shared_lines(docs, keep).collect())) == plain_version(rows, 5)


def test_runs_are_merged_and_leave_out_settled_lines(spark):
    runs = linededup.LineRuns(spark, 2)
    batch = lambda low, lines: spark.createDataFrame([(low + i, line) for i in range(3) for line in lines], "id long, line binary")
    for low in (100, 50, 20, 10):
        runs.add(batch(low, [b"everywhere", b"%d" % low]), 100)
    assert [len(level) for level in runs.levels] == [1, 1]
    assert {(bytes(r.line), r.docs, r["last"]) for r in runs.shared().collect()} == {
        (b"everywhere", 3, 102), (b"100", 3, 102), (b"50", 3, 52), (b"20", 3, 22), (b"10", 3, 12)}
    runs.close()


def test_an_empty_table_gives_an_empty_one(spark):
    assert linededup.without_shared_lines(spark.createDataFrame([], "id long, text string"), keep).count() == 0
