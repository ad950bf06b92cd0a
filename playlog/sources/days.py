"""The play table laid out by UTC day.

Plays lie in one folder per day, sorted by song, so a question about a period reads only its days and
one about a song only the row groups that may hold it. Adding plays adds files to their days
and touches no others.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playlog.functions.expressions import day_text
from playlog.sources.schemas import LISTENING_TABLE

PLAYS_BY_DAY = StructType([*LISTENING_TABLE.fields, StructField("day", StringType())])


def days_path(folder: str) -> str:
    return os.path.join(folder, "plays_by_day")


def add_to_days(plays: DataFrame, folder: str) -> None:
    """Append ``plays`` (rows of the listening table) to the days they were played on.

    Rows are dealt out by ranges of day and song, so a busy day is written by several tasks.
    """
    rows = plays.select(*LISTENING_TABLE.names, day_text("played_at").alias("day"))
    order = ["day", "song_id", "played_at"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("day").mode("append").parquet(days_path(folder))


def has_days(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.schema(PLAYS_BY_DAY).parquet(days_path(folder))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_days(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None, days: list[str] | None = None
) -> DataFrame:
    """The plays from day ``first`` to ``last``, or of the given ``days``; other days aren't read."""
    plays = spark.read.schema(PLAYS_BY_DAY).parquet(days_path(folder))
    if first is not None:
        plays = plays.where(F.col("day") >= first)
    if last is not None:
        plays = plays.where(F.col("day") <= last)
    return plays if days is None else plays.where(F.col("day").isin(days))
