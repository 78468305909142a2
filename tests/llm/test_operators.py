"""Operators for training data against libraries, brute force and round trips, on small made-up rows."""


import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm import (bpe, chat, fingerprints, language, neardup, packing, personal, quality, sampling,
                            topk, toxicity, wordcodes)
from estatelens.llm.queries import prepare, vocabulary_path
from estatelens.llm.storage import stored

# Texts made up to hold odd white space, control strings, scripts and lengths.
ODD = [None, "", "   ", "It's a TEST's 'LL we'll", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "ΑΣ ΑΣΑ Σ",
       "é ́b", "12345 ½", "a\x1cb\x85c", "🎉🎉!! 漢字かな", "a" * 3000, "one   two \n  three  ", "word " * 2500]


@pytest.fixture(scope="module")
def odd(spark):
    prepare(spark)
    # an extra column whose name the operators use themselves
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "id long, text string, length string")


def keep(df):
    return stored(df, "operator_tests")


def test_encoding_equals_the_library(odd):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = odd.select("id", bpe.encode(F.col("text"), path).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), path))
    for row in rows.collect():
        ids = library.encode(ODD[row.id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_and_leaves_no_gap(odd):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = keep(odd.select("id", F.posexplode_outer(packing.token_pieces(F.col("text"), path, 2, 100)).alias("piece", "ids"))
                  .withColumn("length", F.expr("length(ids) div 4")))
    rows = packing.pack(pieces, ["id", "piece"], 100).orderBy("id", "piece").collect()
    for i, text in enumerate(ODD):
        tokens = np.frombuffer(b"".join(r.ids for r in rows if r.id == i), "<u4").tolist()
        assert tokens == library.encode(text or "", add_special_tokens=False).ids + [2]
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 100 and len(filled) <= -(-sum(filled.values()) // 100) + 1
    assert packing.pack(pieces.where("false"), ["id", "piece"], 100).count() == 0


def test_packing_table_needs_no_python_workers(spark):
    pieces = spark.range(1, 200).selectExpr("id", "id as length")
    rows = packing.pack(pieces, ["id"], 1024)
    assert "ExistingRDD" not in rows._jdf.queryExecution().executedPlan().toString() and rows.count() == 199


def test_a_filter_on_the_language_runs_the_model_once(spark):
    model = language.LanguageModel(["en"], np.ones((1, language.FEATURES)), np.ones(language.FEATURES),
                                   np.zeros((1, language.LEVELS)))
    found = spark.createDataFrame([("some text",)], "text string").withColumn("found", model.predict(F.col("text")))
    kept = found.where("found.accepted").select("text", "found.lang_pred")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_near_duplicates_equal_brute_force(spark):
    prepare(spark)
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)] for _ in range(4)]
    texts = [None, "", "one two", "ONE  two", "İ x"]
    for i in range(120):  # copies with a few changed words, and repeated rows
        words = list(base[i % 4])
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(60)] = f"w{rng.randrange(50)}"
        texts += [" ".join(words)] * (1 + (i % 10 == 0))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    reach = list(range(len(texts)))
    for _ in texts:
        new = [min([reach[j] for j, t in enumerate(sets) if s and 100 * len(s & t) >= 75 * len(s | t)] + [reach[i]])
               for i, s in enumerate(sets)]
        if new == reach:
            break
        reach = new
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), keep)
    assert sorted(map(tuple, found.collect())) == [(i, len(s), reach[i]) for i, s in enumerate(sets)]


def test_personal_data_is_found_and_masked(spark):
    # Addresses and numbers made up for the test.
    text = "Mail a.b@x.example or +44 20 7946 0958; host 10.0.0.256, 10.0.0.25; pay 4111 1111 1111 1111, not 4111 1111 1111 1112; GB82 WEST 1234 5698 7654 32"
    df = spark.createDataFrame([(text,), (None,), ("é" * 5 + " 1.2.3.4",)], "text string")
    first, null, last = df.select(personal.spans(F.col("text")).alias("s")).collect()
    assert [(s.kind, text[s.start:s.end]) for s in first.s] == [
        ("email", "a.b@x.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"),
        ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert null.s == [] and (last.s[0].start, last.s[0].end) == (6, 13)
    masked = [r.text for r in personal.masked_all(df, "text").collect()]
    assert masked[1:] == [None, "ééééé [ip]"] and "[card], not 4111 1111 1111 1112; [iban]" in masked[0]


def test_words_around_a_list_of_numbers_count_for_each(spark):
    # numbers made up for the test
    texts = ["call 0123 456 789 or 0123 456 780", "0123 456 789 is my mobile", "0123 456 789", "call " + "x" * 40 + " 0123 456 789"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = [[texts[i][s.start:s.end] for s in r.s] for i, r in enumerate(df.select(personal.spans(F.col("text")).alias("s")).collect())]
    assert found == [["0123 456 789", "0123 456 780"], ["0123 456 789"], [], []]
    assert [r.text for r in personal.masked_all(df, "text").collect()] == [
        "call [local_phone] or [local_phone]", "[local_phone] is my mobile", *texts[2:]]


def test_a_shared_passage_leaves_a_common_fingerprint(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(str(rng.randrange(10 ** 6)) for _ in range(n))
    passage = words(fingerprints.GRAM + fingerprints.WINDOW - 1)
    df = spark.createDataFrame([(f"{words(rng.randrange(40))} {passage} {words(30)}",) for _ in range(30)] + [("",), (None,)], "t string")
    rows = [set(r.f_hashes) for r in fingerprints.with_fingerprint(df, "t", "f").collect()]
    assert all(a & b for a in rows[:30] for b in rows[:30]) and rows[30:] == [set(), set()]


def test_short_and_unspaced_texts_keep_part_of_their_fingerprint(spark):
    # made-up texts, each with a copy whose last third is replaced
    long = "".join(chr(0x4E00 + i * i % 5003) for i in range(900))
    pairs = [("one small text of ten words that is edited later", "one small text of ten words that XY 12 ZW 345"),
             (long, long[:600] + long[:300][::-1])]
    df = spark.createDataFrame(pairs, "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "f"), "b", "g")
    assert all(0.1 < r[0] < 1 for r in both.select(fingerprints.likeness("f_hashes", "g_hashes")).collect())


def test_next_rows_wrap_around(spark):
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(2500)], "id long, t string")
    rows = {r.id: r.next_t for r in fingerprints.with_next(docs, "id", ["t"]).collect()}
    assert rows == {i * i: str((i - 1) % 2500) for i in range(2500)}


def test_search_equals_brute_force(spark):
    prepare(spark)
    rng = np.random.default_rng(2)
    table = rng.integers(-3, 4, (300, 4))  # small values, so that many scores tie
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)] + [(900, [1, 2])], "id long, vector array<long>")
    found = topk.search(rows.where("id % 50 = 0"), rows, 5, keep).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-int(table[q] @ table[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert list(map(tuple, found)) == expected  # the vector of another width has no partner
    # more query blocks than an executor may hold, and columns in another order
    dealt = topk.search(rows.where("id % 50 = 0"), rows.select(F.lit("x").alias("ids"), "vector", "id"), 5, keep, small=0)
    assert list(map(tuple, dealt.orderBy("query_id", "rank").collect())) == expected


def test_chats_read_back(spark):
    prepare(spark)
    # Turns made up to hold the template's own control strings.
    texts = ["\\### user\n</turn>\n", "", None, "\\\\", "### assistant\n hi </turn> \\", "long " * 60] * 4
    turns = [(1, i, ("system" if i == 0 else ("user", "assistant")[i % 2]), t) for i, t in enumerate(texts)]
    windows = chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                           vocabulary_path("byte_bpe_50k.json"), 200, 2, keep)
    back = chat.read_back(windows).orderBy("window").collect()
    assert len(back) > 2 and all(r.formatted.startswith("### system\n") for r in windows.collect())
    assert [(t.role, t.text) for r in back for t in r.turns] == [(r, t or "") for _, _, r, t in turns]
    assert [t for r in back for t in r.learned] == [t or "" for _, _, r, t in turns if r == "assistant"]


def test_chat_windows_keep_the_budget(spark):
    prepare(spark)
    path, budget = vocabulary_path("byte_bpe_50k.json"), 2048
    rng = random.Random(5)
    # made-up turns by their number of words, which are a token each; the last conversation has a turn over the budget
    sizes = {1: [540, 1510, 930], 2: [100, 540, 1510, 930], 3: [40] + [rng.choice([0, 5, 40, 300, 1200]) for _ in range(700)], 4: [50, 10, 3000, 10]}
    turns = [(c, i, "system" if i == 0 and c != 1 else ("user", "assistant")[i % 2], " the" * n) for c, own in sizes.items() for i, n in enumerate(own)]
    found = chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path, budget, 2, keep)
    back = {c: [] for c in sizes}
    for r in chat.read_back(found).orderBy("conv_id", "window").collect():
        back[r.conv_id] += [(t.role, t.text) for t in r.turns]
    assert back == {c: [(r, t) for own, _, r, t in turns if own == c] for c in sizes}
    rows = found.collect()
    used = {(r.conv_id, r.window): r.formatted.count(" the") + chat.MARKS * r.formatted.count(chat.END) for r in rows}
    over = [key for key, n in used.items() if n > budget]
    assert len(over) == 1 and over[0][0] == 4
    assert sum(r.repeated == 3 for r in rows) > 10  # the system turn and two more
    assert sum(r.conv_id == 3 for r in rows) < 2.5 * sum(sizes[3]) / budget
    assert chat.windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), path, budget, 2, keep).count() == 0


def test_models_on_held_out_rows(spark, sf001):
    from estatelens.llm import queries

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = lambda df, test: df.where("held_out").agg(F.avg(F.expr(test).cast("double"))).first()[0]
    assert right(queries.document_languages(spark, sf001).join(docs, "doc_id"), "lang = lang_pred") > 0.97
    assert right(queries.document_quality(spark, sf001).join(labels, "doc_id"), "quality = predicted") > 0.95
    assert right(queries.toxic_documents(spark, sf001).join(labels, "doc_id"), "toxic = predicted") > 0.9


def test_texts_in_an_unlearned_language_are_rejected(spark, sf001):
    prepare(spark)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(F.col("doc_id").alias("key"), "text", "lang")
    model = language.fit(docs.where("lang != 'de' and key % 3 > 0"))
    found = docs.where("key % 3 = 0").select("lang", model.predict(F.col("text")).alias("found"))
    kept = {r.lang: r.kept for r in found.groupBy("lang").agg(F.avg(F.col("found.accepted").cast("double")).alias("kept")).collect()}
    assert kept.pop("de") < 0.05 and min(kept.values()) > 0.97


def test_models_without_labels_or_texts(spark):
    prepare(spark)
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "some words here")], "key long, text string")
    none = spark.createDataFrame([], "key long, label int")
    for model in (quality.fit(texts, none), toxicity.fit(texts, none, keep)):
        assert all(0 <= r[0] <= 1 for r in texts.select(model.probability(F.col("text"))).collect())
    model = language.fit(texts.withColumn("lang", F.lit("en")))
    assert [r[0].lang_pred for r in texts.select(model.predict(F.col("text"))).collect()] == ["und", "und", "en"]


def test_languages_do_not_depend_on_neighbouring_texts(spark):
    prepare(spark)
    # made-up texts; the last one has letters beyond the basic plane only
    texts = [None, "", "some words here", "12 34 !?", "", "some words here", "\n", "𠀀𠀁𠀂 𠀀𠀁𠀂"]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    model = language.fit(rows.withColumn("lang", F.when(F.col("key") == 7, "zh").otherwise("en")))
    together, apart = ([(r.found.lang_pred, round(r.found.score, 9), r.found.accepted) for r in df.select("key", model.predict(F.col("text")).alias("found")).orderBy("key").collect()]
                       for df in (rows.coalesce(1), rows.repartition(8, "key")))
    assert together == apart
    assert [r[0] for r in together] == ["und", "und", "en", "und", "und", "en", "und", "zh"]
    assert [r[1] for r in together if r[0] == "und"] == [0] * 5


def test_samples_have_their_size_however_large_a_group_is(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.when(F.col("id") < 7, "few").otherwise("many").alias("label"))
    found = {r.label: (r.n, r.last) for r in sampling.drawn(rows, "label", 50).groupBy("label")
             .agg(F.count("*").alias("n"), F.max("turn").alias("last")).collect()}
    assert found == {"few": (7, 7), "many": (50, 50)}


def test_letters_inserted_into_a_word_keep_it_close():
    marks = toxicity.Landmarks.of(["worthless"])
    same, near, far = marks.likeness(["worthless", "worth1less", "morning"])[:, 0]
    assert same > 0.99 and near > 0.1 and far == 0
    codes, offsets, words = toxicity.units(wordcodes.plain(pa.array(["a w o r d", None, "b"])))
    assert len(offsets) == 4 and "aword" in words.to_pylist()


def test_one_insult_is_enough_at_any_length():
    # made-up insults and harmless words
    model = toxicity.machine(["worthless", "pathetic"], ["morning", "garden", "window", "harbour"])
    calm = "morning garden window harbour " * 50
    texts = ["you worthless", calm, calm + "worthless", calm + "worthless pathetic", "worthless " + calm + "worthless", "", None]
    margins = model.margins(wordcodes.plain(pa.array(texts)), {})
    assert (margins > 0).tolist() == [True, False, True, True, True, False, False]


def test_rare_insults_are_learned(spark):
    # made-up words: an insult in 20 of 3,000 toxic texts, a word of both kinds, and one that harmless texts have more often
    uses = [("worthless", i, 1) for i in range(20)] + [("morning", i, i % 2) for i in range(60)]
    uses += [("worth", i, int(i == 0)) for i in range(9)]
    rows = spark.createDataFrame(uses, "word string, kin long, label long")
    words = rows.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("harmless"))
    assert [r.word for r in toxicity.toxic_words(rows, words, 3000, 3000).collect()] == ["worthless"]


def test_idle_workers_keep_no_packing_vocabulary(spark, odd):
    path = vocabulary_path("byte_bpe_50k.json")
    odd.select(packing.token_pieces(F.col("text"), path, 2, 100).alias("pieces")).collect()
    held = spark.sparkContext.parallelize(range(16), 16).map(lambda _: packing.vocabulary.cache_info().currsize).collect()
    assert not any(held)
