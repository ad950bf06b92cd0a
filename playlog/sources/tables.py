"""Reading and writing the stored tables and landed pages of one folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files). Every read uses the declared
schema from :mod:`playlog.sources.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def use_utc(spark: SparkSession) -> None:
    """All instants are UTC; day and hour formatting follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Store:
    """Lazy accessor for the tables of one folder: ``Store(spark, d).song``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        use_utc(spark)
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as table ``name`` under ``out_dir`` and return its path."""
    path = table_path(out_dir, name)
    df.write.mode(mode).parquet(path)
    return path


def append_table(df: DataFrame, out_dir: str, name: str) -> str:
    """Append ``df`` to table ``name`` by column name; absent columns are NULL.

    The table must be stored as a folder of part files; the appended rows
    become new part files beside the old ones, so readers of the folder see
    old and new rows together and nothing is rewritten.
    """
    columns = [f.name for f in TABLES[name].fields]
    present = set(df.columns)
    rows = df.select(
        *[
            F.col(c).cast(TABLES[name][c].dataType) if c in present
            else F.lit(None).cast(TABLES[name][c].dataType).alias(c)
            for c in columns
        ]
    )
    path = table_path(out_dir, name)
    rows.write.mode("append").parquet(path)
    return path
