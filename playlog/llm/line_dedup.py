"""Removal of lines that many documents share.

Lines are equal when they are identical after white space at both ends is
stripped and A-Z is lower-cased. A line found in at least ``min_docs`` documents is
dropped everywhere, or everywhere but at its first occurrence.

Only hashes move. They are range-partitioned by hash and document with a secondary
sort by position, so a line that a third of all documents share spreads over many
tasks; each task passes on the first occurrence of a line in a document and adds them
up per line before anything else is shuffled. The common lines, usually few, are stored and
joined with the hashes once more: broadcast if they are small, else in a join whose large
groups Spark splits. What comes back is a bitmap per document that loses lines: 64-bit words
with a bit for each line, up to the last dropped one.

A document is its id and its text: rows that repeat both count as one document,
rows that share only the id are told apart, and a null id is an id like any other. A null or
empty text is one empty line. Keys shorter than ``min_chars`` characters never
count, so blank lines stay. Texts and lines may have any length; positions are 32-bit
numbers. Of first occurrences the one with the smallest id counts (null first), then the one
in the text with the lower hash, then the earlier line. An empty table gives an empty result.
Other columns of the input don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.exact_dedup import normalised
from playlog.sources.checkpoints import stored_once
from playlog.sources.tables import table_path

#: White space that is stripped from both ends of a line.
BLANKS = " \t\x0b\x0c\r"
#: Documents from which a line counts as common.
MIN_DOCS = 10
#: Columns that tell a document: its id and the hash of its text.
DOCUMENT = ("doc_id", "text_hash")


def split_lines(text: Column) -> Column:
    """The lines of a text; at least one."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` of each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that may count: its document, position and 128-bit hash."""
    lines = docs.select(*DOCUMENT, F.posexplode(split_lines(normalised(F.col("text")))).alias("position", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return lines.where(F.length(key) >= min_chars).select(
        *DOCUMENT, "position", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit("line"), key).alias("hash2")
    )


def common_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """``hash``, ``hash2`` of lines in at least ``min_docs`` documents, and the first occurrence."""
    line = ("hash", "hash2")
    spread = hashes.repartitionByRange(*line, *DOCUMENT).sortWithinPartitions(*line, *DOCUMENT, "position")
    first = spread.groupBy(*line, *DOCUMENT).agg(F.min("position").alias("position"))
    return (
        first.groupBy(*line)
        .agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct(*DOCUMENT, "position")).alias("first"))
        .where(F.col("docs") >= min_docs)
    )


def dropped_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``dropped`` for each document that loses lines.

    ``dropped`` is an array of 64-bit words; line ``p`` is dropped when bit ``p % 64`` of
    word ``p / 64`` is set.
    """
    hashes = line_hashes(identified(docs, id_col, text_col), min_chars)
    common = stored_once(common_lines(hashes, min_docs))
    found = hashes.join(common, ["hash", "hash2"])
    if keep_first:
        found = found.where(~F.struct(*DOCUMENT, "position").eqNullSafe(F.col("first")))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("position") % 64)
    words = found.groupBy(*DOCUMENT, F.floor(F.col("position") / 64).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    bitmaps = words.groupBy(*DOCUMENT).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.max("word").alias("last")
    )
    bits = F.transform(F.sequence(F.lit(0), "last"), lambda word: F.coalesce(F.col("bits")[word], F.lit(0)))
    return bitmaps.select(*DOCUMENT, bits.alias("dropped"))


def drop_lines(lines: Column, dropped: Column) -> Column:
    """The lines whose bit isn't set in ``dropped``; a null bitmap drops none."""

    def stays(line: Column, position: Column) -> Column:
        word = F.coalesce(F.get(dropped, F.floor(position / 64).cast("int")), F.lit(0))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % 64)
        return word.bitwiseAND(bit) == 0

    return F.when(dropped.isNull(), lines).otherwise(F.filter(lines, stays))


def clean_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``doc_id``, ``lines`` and the ``kept`` ones of every row, in order."""
    dropped = dropped_lines(docs, id_col, text_col, min_docs, min_chars, keep_first)
    joined = identified(docs, id_col, text_col).alias("d").join(
        dropped.alias("x"),
        F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.text_hash") == F.col("x.text_hash")),
        "left",
    )
    lines = joined.select("d.doc_id", split_lines(F.col("text")).alias("lines"), "dropped")
    return lines.select("doc_id", "lines", drop_lines(F.col("lines"), F.col("dropped")).alias("kept"))


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more ``documents`` share; a digest of what stays."""
    cleaned = clean_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    n_lines = F.size("lines").cast("bigint")
    return cleaned.select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_dropped"),
        F.sha2(F.concat_ws("\n", "kept"), 256).alias("kept_sha256"),
    )
