"""Exact de-duplication of texts with two-pass Bloom filtering.

Texts are equal when they are identical after lower-casing A-Z only. Of equal
texts the row with the largest id stays.

The first pass folds every text into a short signature (a word number and a
few bits inside that 64-bit word), counts signatures with map-side partial
sums, and sets the bits of those seen more than once in a blocked Bloom
filter. The second pass tests every row against that filter. A row whose bits
are not all set is certainly unique and passes straight through; only the
others are shuffled and grouped by their SHA-256 digest, which decides.

The filter has at most ``filter_words`` words of 64 bits and is the only thing
broadcast, so its size is bounded whatever the input. A filter that is small
for its data lets more unique rows into the exact grouping; it never changes
the result.

Everything is built-in Spark expressions. Null texts count as empty, so they
equal each other and the empty text. Rows with the same id and the same text
are one document: it is reported once, with all its rows in ``group_size``, and
kept once. A null id sorts before every other id. An empty table gives an empty
result. Input columns may have any names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.sources.checkpoints import cut_lineage
from playlog.sources.tables import table_path

#: 64-bit words of the Bloom filter: 8 MB of bits.
FILTER_WORDS = 1 << 20


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and null as empty."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def _bits(key: Column) -> Column:
    """Three bits of a 64-bit word, chosen by the low 18 bits of ``key``."""
    bits = [
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(key, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(3)
    ]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def _word(key: Column, filter_words: int) -> Column:
    return F.shiftrightunsigned(key, 18) % F.lit(filter_words)


def repeated_filter(keys: DataFrame, key: str, filter_words: int = FILTER_WORDS) -> DataFrame:
    """First pass: the Bloom filter of the 64-bit keys that occur more than once.

    One row per non-empty word: ``filter_word`` and its ``filter_bits``.
    """
    return (
        keys.select(
            _word(F.col(key), filter_words).alias("filter_word"), _bits(F.col(key)).alias("bits")
        )
        .groupBy("filter_word", "bits")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .groupBy("filter_word")
        .agg(F.bit_or("bits").alias("filter_bits"))
    )


def bloom_filter(keys: DataFrame, key: str, filter_words: int = FILTER_WORDS) -> DataFrame:
    """The Bloom filter of all the 64-bit keys, in the same form."""
    bits = keys.select(
        _word(F.col(key), filter_words).alias("filter_word"), _bits(F.col(key)).alias("bits")
    )
    return bits.groupBy("filter_word").agg(F.bit_or("bits").alias("filter_bits"))


def mark_found(
    rows: DataFrame, key: str, words: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Second pass: add ``maybe_found``, false only for keys that aren't in the filter."""
    bits = _bits(F.col(key))
    found = F.col("filter_bits").bitwiseAND(bits) == bits
    return (
        rows.withColumn("filter_word", _word(F.col(key), filter_words))
        .join(F.broadcast(words), "filter_word", "left")
        .withColumn("maybe_found", F.coalesce(found, F.lit(False)))
        .drop("filter_word", "filter_bits")
    )


def duplicate_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = FILTER_WORDS
) -> DataFrame:
    """One row per document: its digest, the row that stays and the group's size.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digests = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"),
        ).withColumn("key", F.xxhash64("text_sha256"))
    )
    marked = mark_found(
        digests, "key", repeated_filter(digests, "key", filter_words), filter_words
    )
    once = marked.where(~F.col("maybe_found")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    copies = (
        marked.where("maybe_found")
        .groupBy("text_sha256", "doc_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    groups = copies.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    grouped = copies.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
    return once.unionByName(grouped)


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = FILTER_WORDS
) -> DataFrame:
    """The rows that stay, with the columns of ``docs``.

    Of rows equal in id and normalised text, the one with the largest text stays.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(id_col), F.col(text_col)).alias("rank"),
        normalised(F.col(text_col)).alias("same"),
    )
    keys = rows.select(F.xxhash64("same").alias("key"))
    marked = mark_found(
        rows.withColumn("key", F.xxhash64("same")),
        "key",
        repeated_filter(keys, "key", filter_words),
        filter_words,
    )
    once = marked.where(~F.col("maybe_found")).select("row")
    kept = (
        marked.where("maybe_found")
        .withColumn("digest", F.sha2("same", 256))
        .groupBy("digest")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row")
    )
    return once.unionByName(kept).select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the exact copies among all ``documents``."""
    return duplicate_report(spark.read.parquet(table_path(tables_dir, "documents")))
