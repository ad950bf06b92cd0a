"""Exact ordered scans over groups that may be very large.

``Window.partitionBy(group).orderBy(...)`` sorts a whole group in one task.
When one listener (or one listener-and-song) holds a large share of all
rows that task becomes the bottleneck. The helpers here compute the same
values - a row's 1-based position in its group, the previous row's value,
a running maximum - with windows partitioned by ``(group, chunk)`` where
``chunk`` is a coarse, order-preserving bucket of the sort key (a day of
play time, a pull id). Each chunk is bounded by how fast a person can
listen, or by the page limit of a pull. A small per-chunk summary carries
counts and last values across chunk borders; it has one row per
``(group, chunk)`` rather than one per event.

``chunk`` names a column of the input that is monotone in the order: if
row a sorts before row b in the group, chunk(a) <= chunk(b). Keeping it as
a named column lets consecutive scans share one ``(group, chunk)``
partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.sources.checkpoints import cut_lineage


def _order_struct(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk: str,
    pos_col: str = "pos",
    prev_of: str | None = None,
    prev_col: str = "prev",
    first_col: str | None = None,
) -> DataFrame:
    """Add ``pos_col``: the row's 1-based position in its group's order.

    With ``prev_of``, also add ``prev_col``: that column's value in the
    previous row of the group (NULL for the first row). With ``first_col``,
    add a boolean that is true for the group's first row, so a NULL
    previous value can be told apart from no previous row.
    ``order_cols`` must order each group totally.
    """
    group_cols = list(group_cols)
    base = df
    in_chunk = Window.partitionBy(*group_cols, chunk).orderBy(*order_cols)
    keyed = base.withColumn("_rn", F.row_number().over(in_chunk))
    if prev_of is not None:
        keyed = keyed.withColumn("_lag", F.lag(prev_of).over(in_chunk))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if prev_of is not None:
        aggs.append(F.max_by(F.col(prev_of), _order_struct(order_cols)).alias("_last"))
    summary = base.groupBy(*group_cols, chunk).agg(*aggs)
    across = Window.partitionBy(*group_cols).orderBy(chunk)
    summary = summary.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if prev_of is not None:
        summary = summary.withColumn("_carry", F.lag("_last").over(across))
    summary = summary.drop("_n", "_last")

    out = keyed.join(summary, [*group_cols, chunk], "inner")
    out = out.withColumn(pos_col, F.col("_offset") + F.col("_rn"))
    if prev_of is not None:
        out = out.withColumn(
            prev_col, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
        )
    if first_col is not None:
        out = out.withColumn(first_col, F.col(pos_col) == 1)
    return out.drop("_rn", "_lag", "_offset", "_carry")


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk: str,
    value_col: str,
    out_col: str,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over the group's rows up to this one.

    With ``exclusive``, the current row is left out (rows strictly before).
    """
    group_cols = list(group_cols)
    base = df
    in_chunk = (
        Window.partitionBy(*group_cols, chunk)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    keyed = base.withColumn("_local", F.max(value_col).over(in_chunk))
    summary = base.groupBy(*group_cols, chunk).agg(F.max(value_col).alias("_cmax"))
    across = Window.partitionBy(*group_cols).orderBy(chunk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("_carry", F.max("_cmax").over(across)).drop("_cmax")
    out = keyed.join(summary, [*group_cols, chunk], "inner")
    return out.withColumn(out_col, F.greatest("_local", "_carry")).drop("_local", "_carry")


def day_chunk(ts_col: str) -> Column:
    """Day number of an instant: a chunk for orders that start with it."""
    return F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(86400))


def run_starts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk: str,
    value_col: str,
    out_col: str = "run_start",
) -> DataFrame:
    """Add ``out_col``: the group position of the first row of the row's run.

    A run is a maximal stretch of consecutive rows (in ``order_cols``
    order) with equal, non-NULL ``value_col``; a NULL value is a run of
    its own. One window over ``(group, chunk)`` finds runs inside each
    chunk; a per-chunk summary (row count, first and last value, length of
    the leading run, start of the last run) then tells which leading runs
    continue from the previous chunk and where those runs began, so the
    rows are sorted once and only the summary moves again.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    w = Window.partitionBy(*group_cols, chunk).orderBy(*order_cols)
    rows = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lag", F.lag(value_col).over(w))
        .withColumn(
            "_local",
            F.max(
                F.when(
                    (F.col("_rn") == 1) | v.isNull() | F.col("_lag").isNull() | (v != F.col("_lag")),
                    F.col("_rn"),
                )
            ).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    summary = rows.groupBy(*group_cols, chunk).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(value_col, "_rn").alias("_first"),
        F.max_by(value_col, "_rn").alias("_last"),
        F.count(F.when(F.col("_local") == 1, 1)).alias("_lead"),
        F.max("_local").alias("_last_start"),
    )
    across = Window.partitionBy(*group_cols).orderBy(chunk)
    summary = (
        summary.withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn(
            "_continues",
            F.coalesce(F.col("_first") == F.lag("_last").over(across), F.lit(False)),
        )
        .withColumn(
            "_val",
            F.when(
                ~(F.col("_continues") & (F.col("_lead") == F.col("_n"))),
                F.col("_offset") + F.col("_last_start"),
            ),
        )
        .withColumn(
            "_ends",
            F.max("_val").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .withColumn("_carried", F.lag("_ends").over(across))
        .select(*group_cols, chunk, "_offset", "_continues", "_carried")
    )
    out = rows.join(summary, [*group_cols, chunk], "inner")
    return out.withColumn(
        out_col,
        F.when((F.col("_local") == 1) & F.col("_continues"), F.col("_carried")).otherwise(
            F.col("_offset") + F.col("_local")
        ),
    ).drop("_rn", "_lag", "_local", "_offset", "_continues", "_carried")


def numbered(df: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: gapless numbers from 0, in no particular order.

    Rows are checkpointed and counted per partition, so no task sees more than
    its own rows and one small row per partition.
    """
    rows = cut_lineage(df).withColumn("_id", F.monotonically_increasing_id())
    rows = rows.withColumn("_part", F.shiftright("_id", 33)).withColumn("_id", F.col("_id").bitwiseAND(2**33 - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return rows.join(parts, "_part").withColumn(out_col, F.col("_first") + F.col("_id")).drop("_part", "_id", "_first")
