"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet and read again, so a stage that is done is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import exact_dedup, near_duplicates, packing, quality, secret_scan
from playlog.sources.checkpoints import scratch_folder
from playlog.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    good = quality.score(F.col("text"), quality.fit(docs)) >= quality.LEAST_SCORE
    return docs.where(good)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind and count the characters again."""
    clean = docs.withColumn("text", secret_scan.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and order all remaining texts into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
