"""The operators of this subpackage applied to the stored tables with production parameters.

Each query reads the whole table from ``data_dir``.  Vocabulary files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (bpe, chat, divergence, fingerprints, language, linededup, neardup, packing, personal, quality,
                            repeats, topk, toxicity)
from estatelens.llm.storage import stored
from estatelens.sources.tables import table_path
from estatelens.workspace import ship_package

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TEXTS_PER_BATCH = 2000


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prepare(spark: SparkSession, texts_per_batch: int = TEXTS_PER_BATCH) -> None:
    """Make the session fit for Python functions over whole texts."""
    ship_package(spark)
    # texts are long: with the default of 10,000 rows a batch would take much of a Python worker's memory
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", texts_per_batch)


def read(spark: SparkSession, data_dir: str, table: str, *columns: str | Column) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text."""
    path = vocabulary_path("word_bpe_49k.json")
    encoded = read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(bpe.decode(F.col("ids"), path)).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1,024: one row per piece with its place."""
    return packed(read(spark, data_dir, "documents", "doc_id", "text"))


def packed(docs: DataFrame) -> DataFrame:
    """The tokens of documents (doc_id, text), each closed by the end token, as pieces with their place in a sequence."""
    pieces = packing.token_pieces(F.col("text"), vocabulary_path("byte_bpe_50k.json"), END_TOKEN, SEQUENCE_TOKENS)
    length = F.expr("length(ids) div 4")
    start = F.expr(f"if(piece = 0, 0, first_length + (piece - 1L) * {SEQUENCE_TOKENS})")
    table = stored(
        docs.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.expr("length(pieces[0]) div 4").alias("first_length"),
                F.posexplode_outer("pieces").alias("piece", "ids"))  # never empty; a plain explode runs the UDF twice
        .select("doc_id", "piece", start.alias("start"), length.alias("length"), F.crc32("ids").alias("ids_crc32")),
        "packed_documents")
    return packing.pack(table, ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


def held_out(doc_id: Column) -> Column:
    """The third of the documents that models never learn labels from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def known_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return (read(spark, data_dir, "labels", F.col("doc_id").alias("key"), F.col(label).alias("label"))
            .where(~held_out(F.col("key"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, its cosine to the nearest centroid, and whether that is near enough."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and the label it implies."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    model = quality.fit(docs.select(F.col("doc_id").alias("key"), "text"), known_labels(spark, data_dir, "quality"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.probability(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document and whether it is high enough to act on."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    model = toxicity.fit(docs.select(F.col("doc_id").alias("key"), "text"), known_labels(spark, data_dir, "toxic"),
                         lambda df: stored(df, "toxicity"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.probability(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    rows = topk.usable(read(spark, data_dir, "embeddings", "vec_id", "embedding"), "embedding").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.search(rows.where(F.col("id") % 50 == 0), rows, 5, lambda df: stored(df, "nearest_vectors"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are.

    The edited copy has its last third replaced by the beginning of the next
    document in descending order of doc_id.
    """
    docs = read(spark, data_dir, "documents", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = fingerprints.with_fingerprint(docs, "text", "fingerprint")
    both = fingerprints.with_next(printed, "doc_id", ["text", "fingerprint_hashes"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = both.withColumn("n_chars", size.cast("long")).withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third)))
    return fingerprints.with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", sha256(F.col("edited")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint_hashes", "edited_fingerprint_hashes").alias("near_edited"),
        fingerprints.likeness("fingerprint_hashes", "next_fingerprint_hashes").alias("near_next"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts per kind, all spans, and a digest of the strict kinds' spans."""
    found = read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", personal.spans(F.col("text")).alias("found"))
    listed = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    strict = F.filter("found", lambda s: s["kind"].isin(*personal.BASE))
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in personal.BASE],
        sha256(listed(strict)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the one with the smallest doc_id is kept."""
    docs = read(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    found = neardup.near_duplicates(docs, lambda df: stored(df, "near_duplicates"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that five or more documents share: line counts and a digest of what stays."""
    docs = read(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text")
    kept = linededup.without_shared_lines(docs, lambda df: stored(df, "line_dedup"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training in windows of 2,048 tokens, and digests of what reads back from them."""
    prepare(conversations.sparkSession)
    formatted = chat.windows(conversations, vocabulary_path("byte_bpe_50k.json"), 2048, 2,
                             lambda df: stored(df, "conversations"))
    back = chat.read_back(formatted).select(
        "conv_id", "window", "size", F.size("turns").alias("n"), F.array_join("learned", "").alias("learned"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"))
    whole = back.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("size").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select("conv_id", "n_turns", sha256(joined("turns")).alias("turns_sha256"),
                        F.length(joined("learned")).cast("long").alias("loss_chars"),
                        sha256(joined("learned")).alias("loss_sha256"), "formatted_chars")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    docs = read(spark, data_dir, "documents", "lang", "source", "text")
    return divergence.audit(docs, lambda df: stored(df, "source_divergence"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Over documents (doc_id, text): how many runs of repeated words each has, the most repeated one, and digests.

    The most repeated run is the longest for its period; ties go to the first
    one, then to the shortest period.
    """
    prepare(docs.sparkSession)
    found = docs.select("doc_id", repeats.collapse(F.col("text")).alias("found")).select("doc_id", "found.*")
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("best", F.reduce("runs", none, lambda best, run: F.when(better(best, run), run).otherwise(best)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    sha256(F.array_join(listed, "")).alias("runs_sha256"), sha256(F.col("text")).alias("collapsed_sha256")))
