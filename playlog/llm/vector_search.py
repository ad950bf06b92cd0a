"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. Vectors with
neighbouring keys form annuli of about ``ANNULUS`` vectors, each with its inner and
outer radius and its largest norm. For a query q at distance D from a pivot and a vector
x of an annulus from r to s around it, the triangle inequality gives
``|q - x| >= max(0, r - D, D - s)``, and so an upper bound of the score,
``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2``.

A query first searches the annulus it lies in. Its k-th score there is the limit: of the
other annuli, taken in the order of their bounds, the search stops at the first whose
bound lies below it. What remains is compared exactly, blocks of queries against blocks of
vectors, and the best k of all annuli are merged.

An annulus whose vectors all share one key (copies of a vector) is split by id, so blocks
stay bounded. Only pivots, annulus borders and one row per annulus reach the driver.

Components count as ``floor(256 * x)``. Vectors that are null or hold null or non-finite
components take no part; shorter vectors are filled up with zeros. Ties go to the smaller
id. Of rows that repeat an id one counts, that with the least components in binary order.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.sharding import range_of, sampled_splitters
from playlog.sources.checkpoints import cut_lineage
from playlog.sources.tables import table_path

PIVOTS = 32
ANNULUS = 2048
QUERY_BLOCK = 4096
#: Pivot distances are kept in steps of 1 / STEP in the keys.
STEP = 16


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i8").reshape(-1, width)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    square = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is exact while they are small."""
    if max(abs(queries).max(), abs(rows).max()) < 1 << 22:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _packed(vector: Column, width: int) -> Column:
    """Whole-number components as little-endian 64-bit integers."""

    @F.pandas_udf("binary")
    def pack(batch: pd.Series) -> pd.Series:
        return batch.map(lambda v: np.pad(np.floor(256 * np.asarray(v, float)), (0, width - len(v))).astype("<i8").tobytes())

    return pack(vector)


def index(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, np.ndarray, int]:
    """Vectors with their annulus and distance, the pivots, and the vectors' width."""
    sound = vectors.where(
        F.col(vector_col).isNotNull()
        & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ).select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    width, rows = sound.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    width = max(width, 1)
    packed = cut_lineage(
        sound.select("vec_id", _packed(F.col("vector"), width).alias("x")).groupBy("vec_id").agg(F.min("x").alias("x"))
    )
    sample = packed.orderBy(F.xxhash64("vec_id", "x")).select("x").distinct().limit(PIVOTS).toPandas()["x"]
    pivots = _matrix(sample, width).astype(float) if rows else np.zeros((1, width))

    @F.pandas_udf("pivot int, distance double, norm double")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        x = _matrix(batch, width)
        apart = _distances(x, pivots)
        pivot = apart.argmin(axis=1)
        norm = (x.astype(float) ** 2).sum(axis=1)
        return pd.DataFrame({"pivot": pivot, "distance": apart[np.arange(len(x)), pivot], "norm": norm})

    keyed = cut_lineage(
        packed.withColumn("near", nearest("x"))
        .select("vec_id", "x", "near.*")
        .withColumn("key", F.col("pivot") * F.lit(1 << 40) + F.floor(F.col("distance") * STEP))
        .withColumn("size", F.lit(1).cast("bigint"))
    )
    splitters = sampled_splitters(keyed, max(1, -(-rows // ANNULUS)), rows)
    ranged = keyed.withColumn("range", range_of(splitters)("key"))
    parts = ranged.groupBy("range", "pivot").agg(F.ceil(F.count(F.lit(1)) / (2 * ANNULUS)).alias("parts"))
    annulus = F.xxhash64("range", "pivot", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    return ranged.join(F.broadcast(parts), ["range", "pivot"]).withColumn("annulus", annulus), pivots, width


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best others."""
    indexed, pivots, width = index(vectors, id_col, vector_col)
    indexed = cut_lineage(indexed.select("vec_id", "x", "pivot", "distance", "norm", "annulus"))
    queries = indexed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("x").alias("q"), "annulus")
    rings = (
        indexed.groupBy("annulus", "pivot")
        .agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.max("norm").alias("norm"))
        .toPandas()
    )

    blocks = indexed.groupBy("annulus").agg(F.collect_list(F.struct("vec_id", "x")).alias("rows"))
    found = "query_id bigint, vec_id bigint, score bigint"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, rows in zip(batch["asked"], batch["rows"], strict=True):
                ids = np.array([r["vec_id"] for r in rows])
                query_ids = np.array([r["query_id"] for r in asked])
                scores = _scores(_matrix([r["q"] for r in asked], width), _matrix([r["x"] for r in rows], width))
                best = []
                for query, own in zip(query_ids, scores, strict=True):
                    other = np.flatnonzero(ids != query)
                    best.append(other[_best(ids[other], own[other], k)])
                at, which = np.repeat(np.arange(len(best)), list(map(len, best))), np.concatenate(best)
                yield pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[which], "score": scores[at, which]})

    def searched(asked: DataFrame) -> DataFrame:
        """The best of each query in each annulus that it asks for."""
        block = F.pmod(F.xxhash64("query_id"), F.lit(-(-asked.count() // QUERY_BLOCK) or 1))
        grouped = asked.groupBy("annulus", block.alias("block")).agg(F.collect_list(F.struct("query_id", "q")).alias("asked"))
        return grouped.join(blocks, "annulus").select("asked", "rows").mapInPandas(search, found)

    home = cut_lineage(searched(queries))
    limits = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("limit"))

    @F.pandas_udf("array<bigint>")
    def promising(q: pd.Series, limit: pd.Series, own: pd.Series) -> pd.Series:
        x = _matrix(q, width)
        apart = _distances(x, pivots)[:, rings["pivot"]]
        gap = np.maximum(0, np.maximum(rings["inner"].to_numpy() - apart, apart - rings["outer"].to_numpy()))
        bound = ((x.astype(float) ** 2).sum(axis=1)[:, None] + rings["norm"].to_numpy() - gap**2) / 2
        keep = bound * (1 + 1e-9) + 1 >= limit.fillna(-np.inf).to_numpy(float)[:, None]
        names = rings["annulus"].to_numpy()
        return pd.Series([names[row & (names != mine)] for row, mine in zip(keep, own, strict=True)])

    asked = queries.join(limits, "query_id", "left").select(
        "query_id", "q", F.explode(promising("q", F.col("limit").cast("double"), "annulus")).alias("annulus")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.unionByName(searched(cut_lineage(asked)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best others for every 50th of the ``embeddings``."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
