"""Shards of near-equal size, cut with sampled splitters.

A size-weighted sample of keys gives quantile boundaries; records are
range-partitioned between them. The exact size of every range is then measured
over all records, ranges that came out overfull are subdivided, and the
resulting slices are dealt to the shards, largest first, each to the shard with
the least in it so far. Records of a slice keep their key order.

A key that many records share makes an overfull range that no boundary can
split; subdividing spreads its records by their other columns instead, so a hot
key never makes a large shard or a large task.

Only the sample (at most about ``SAMPLE`` keys) and one row per slice reach the
driver; the number of slices follows the total size, one per ``SLICE_BYTES``.
Null keys sort first. Every record is placed exactly once, repeated ones too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.sources.checkpoints import cut_lineage
from playlog.sources.tables import table_path

#: Expected number of sampled keys.
SAMPLE = 50_000
#: Ranges per shard at least, so that slices are small next to a shard.
RANGES_PER_SHARD = 64
#: Size from which more ranges are made, so that a slice always fits one task.
SLICE_BYTES = 256 << 20
#: Times the mean range size from which a range counts as overfull.
OVERFULL = 1.5
#: Parts that an overfull range is measured in.
PARTS = 64


def sampled_splitters(keyed: DataFrame, ranges: int, total: int, sample: int = SAMPLE) -> np.ndarray:
    """At most ``ranges - 1`` increasing boundaries of about equal total size.

    A record is drawn with a chance in proportion to its size, so quantiles of
    the drawn keys are quantiles of the size. Larger records than one sample
    step are always drawn, counting as often as steps fit into them.
    """
    step = max(total / sample, 1.0)
    drawn = (
        keyed.select("key", F.floor(F.col("size") / step + F.rand(17)).alias("times"))
        .where("times > 0")
        .toPandas()
    )
    if drawn.empty:
        return np.empty(0, dtype=np.int64)
    drawn = drawn.sort_values("key")
    reached = drawn["times"].cumsum().to_numpy()
    at = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn["key"].to_numpy(dtype=np.int64)[np.minimum(at, len(drawn) - 1)])


def range_of(splitters: np.ndarray):
    """A column function: how many boundaries lie at or below the key."""

    @F.pandas_udf("int")
    def find(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in keys:
            yield pd.Series(np.searchsorted(splitters, batch.to_numpy(), side="right"), dtype="int32")

    return find


def deal(slices: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Give each ``(range, part, size)`` a shard, largest first into the emptiest."""
    heap = [(0, shard) for shard in range(shards)]
    out = []
    for at, part, size in sorted(slices, key=lambda s: (-s[2], s[0], s[1])):
        held, shard = heapq.heappop(heap)
        heapq.heappush(heap, (held + size, shard))
        out.append((at, part, size, shard))
    return out


def shard_by_size(records: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` is the column to range-partition by; it must cast to bigint. The
    records' own columns come back under ``record``.
    """
    spark = records.sparkSession
    lowest = F.lit(-(2**63)).cast("bigint")
    keyed = cut_lineage(
        records.select(
            F.struct("*").alias("record"),
            F.coalesce(key.cast("bigint"), lowest).alias("key"),
            size.cast("bigint").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(shards * RANGES_PER_SHARD, -(-total // SLICE_BYTES))
    placed = keyed.withColumn("range", range_of(sampled_splitters(keyed, ranges, total))("key"))

    sums = placed.groupBy("range").agg(F.sum("size").alias("range_size"))
    overfull = F.col("range_size") > OVERFULL * total / ranges
    split = (
        placed.join(F.broadcast(sums), "range")
        .withColumn("part", F.when(overfull, F.pmod(F.xxhash64("row"), F.lit(PARTS))).otherwise(F.lit(0)))
        .drop("range_size")
    )
    sizes = split.groupBy("range", "part").agg(F.sum("size"), F.count(F.lit(1)).alias("rows")).collect()
    rows = {(r[0], r[1]): r["rows"] for r in sizes}
    dealt = sorted(deal([(r[0], r[1], r[2]) for r in sizes], shards), key=lambda s: (s[3], s[0], s[1]))
    table, held = [], [0] * shards
    for at, part, _, shard in dealt:
        table.append((at, part, shard, held[shard]))
        held[shard] += rows[at, part]
    slices = spark.createDataFrame(table, "range int, part bigint, shard int, first_slot bigint")
    within = Window.partitionBy("range", "part").orderBy("key", "row")
    return split.join(F.broadcast(slices), ["range", "part"]).select(
        "record",
        "size",
        "shard",
        (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Place all ``documents`` in shards of near-equal bytes, in ranges of ``doc_id``.

    A document takes its UTF-8 bytes plus 8; a null text has none.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select("doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 8).alias("size"))
    placed = shard_by_size(records, F.col("doc_id"), F.col("size"), shards)
    return placed.select(
        "record.doc_id",
        "size",
        "record.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
