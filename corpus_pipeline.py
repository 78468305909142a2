"""From raw documents to packed training sequences, in five stages.

Each stage reads the Parquet output of the one before it.  Models learn from
the documents' own labels in ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import language, neardup, personal, quality, queries
from estatelens.llm.storage import stored
from estatelens.sources.tables import table_path

# Python workers outlive a stage and keep what they grew to, so batches are smaller than for a single query.
TEXTS_PER_BATCH = 500


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = queries.known_labels(spark, sf_dir, "quality")
    queries.prepare(spark, TEXTS_PER_BATCH)
    model = quality.fit(docs.select(F.col("doc_id").alias("key"), "text"), labels)
    return docs.where(model.probability(F.col("text")) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in one of the languages that labelled documents have, and name it."""
    queries.prepare(spark, TEXTS_PER_BATCH)
    labelled = docs.where(~queries.held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang")
    found = docs.withColumn("_found", language.fit(labelled).predict(F.col("text"))).where("_found.accepted")
    return found.withColumn("lang", F.col("_found.lang_pred")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    queries.prepare(spark, TEXTS_PER_BATCH)
    groups = neardup.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"), lambda df: stored(df, "without_copies"))
    return docs.join(groups.where("id = component").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal.masked_all(docs, "text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    queries.prepare(spark, TEXTS_PER_BATCH)
    return queries.packed(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", without_copies),
    ("personal_data", masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's output is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
