"""The audit of sources against a plain version, on made-up documents."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from estatelens.llm import divergence
from estatelens.llm.queries import prepare
from estatelens.llm.storage import stored


def keep(df):
    return stored(df, "divergence_tests")


def plain_version(rows, min_docs, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(map(lower, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")))
        counts[lang or "", source or ""] += terms
        held[lang or ""].update(terms.keys())
    out = []
    for lang, terms in held.items():
        kept = [t for t, n in terms.items() if n >= min_docs]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        total = sum(own.values(), Counter())
        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(c) for s, c in own.items()}
        q = shares(total)
        for s in own:
            found = [(s, "pair", o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in own if o != s]
            found += [(s, "term", t, far(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]]
            found.sort(key=lambda r: (r[1], -r[3], r[2].encode()))
            for part, ranked in groupby(found, lambda r: r[1]):
                out += [(lang, *r, i) for i, r in enumerate(ranked, 1) if part == "pair" or i <= top]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    letters = "abcdefgéß漢𠀀"
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 70]))) for _ in range(60)]
    words += ["a", "aa", "a" * 8, "a" * 9, "a" * 16, "a" * 17, "\x85x", "it's", "A1B"]
    rows = [("xx", "none", ""), ("xx", "two", "Solo"), (None, None, None), ("en", None, "a b"), ("en", "digits", "1 2 3"), ("en", "long", "z" * 70_000)]
    for i in range(500):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s1", "s2", "s3"])
        share = words[:20] if source == "s2" else words
        rows.append((lang, source, rng.choice(" .\n\0").join(rng.choice(share) for _ in range(rng.randrange(12))).title()))
    return rows + [rows[-1]] * 3


def test_audit_equals_the_plain_version(spark, rows):
    prepare(spark)
    docs = spark.createDataFrame([(t, s, l, 1) for l, s, t in rows], "text string, source string, lang string, n long")
    for min_docs, top in ((10, 10), (1, 3), (10 ** 6, 10)):
        assert sorted(map(tuple, divergence.audit(docs, keep, min_docs, top).collect())) == plain_version(rows, min_docs, top)
    assert divergence.audit(docs.where("false"), keep).count() == 0


def test_many_sources_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    rows = [("en", f"s{i % 40}", " ".join(rng.choice("abcdefghij") for _ in range(5))) for i in range(400)]
    monkeypatch.setattr(divergence, "CELLS", 100)
    found = divergence.audit(spark.createDataFrame(rows, "lang string, source string, text string"), keep)
    assert sorted(map(tuple, found.collect())) == plain_version(rows, 10, 10)
