"""A stored word index of all songs, so that a typed text doesn't go through every song.

A row says that a term, a word of the song's name or credit, occurs in the song; it carries both
fields, which never change once a song is stored. Rows lie in folders by the first character of
the term, sorted by term. A typed text reads the row groups of one folder that may hold
its longest word, and the songs found there are checked and scored like any search.

Songs that are indexed are listed in a table of their own, written last. An update that
stops halfway is made up for by the next one; reads count a term of a song once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.expressions import WHITESPACE_CLASS, words_of
from playlog.operators import search
from playlog.sources.checkpoints import cut_lineage
from playlog.sources.schemas import SEARCH_QUERIES_TABLE

TERMS = "term string, song_id string, name string, artists_names string, start string"
SONGS = "song_id string"


def terms_of(text: Column) -> Column:
    """The lowercased words of a text that start it or follow a space character."""
    starts = F.split(F.lower(F.coalesce(text, F.lit(""))), " ")
    return F.filter(F.transform(starts, lambda t: F.split(t, WHITESPACE_CLASS)[0]), lambda t: t != "")


def _start(term: Column) -> Column:
    return F.hex(F.encode(F.substring(term, 1, 1), "UTF-8"))


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(os.path.join(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def update(song: DataFrame, folder: str) -> int:
    """Index the songs that the index in ``folder`` lacks; returns how many there were."""
    known = _read(song.sparkSession, folder, "songs", SONGS)
    new = cut_lineage(
        song.select(F.col("spotify_id").alias("song_id"), "name", "artists_names").join(known, "song_id", "left_anti")
    )
    added = new.count()
    if added:
        terms = F.array_distinct(F.concat(terms_of(F.col("name")), terms_of(F.col("artists_names"))))
        rows = new.select(F.explode(terms).alias("term"), "*").withColumn("start", _start(F.col("term")))
        rows = rows.repartitionByRange("start", "term").sortWithinPartitions("start", "term")
        rows.write.partitionBy("start").mode("append").parquet(os.path.join(folder, "terms"))
        new.select("song_id").write.mode("append").parquet(os.path.join(folder, "songs"))
    return added


def index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``term, song_id``: the whole index."""
    return _read(spark, folder, "terms", TERMS).select("term", "song_id").distinct()


def songs_with(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """Songs with a term that begins with the lowercased ``word``, read from its folder alone."""
    start = word[0].encode().hex().upper()
    rows = _read(spark, folder, "terms", TERMS).where((F.col("start") == start) & F.col("term").startswith(word))
    return rows.select(F.col("song_id").alias("spotify_id"), "name", "artists_names").distinct()


def autocomplete(spark: SparkSession, folder: str, text: str, n: int = 5) -> DataFrame:
    """The ``n`` best songs for one typed text, as :func:`playlog.operators.search.autocomplete` finds them."""
    typed = spark.createDataFrame([(0, text)], SEARCH_QUERIES_TABLE)
    words = typed.select(words_of("query")).first()[0] or [""]
    longest = max(words, key=len, default="")
    songs = songs_with(spark, folder, longest) if longest else songs_with(spark, folder, " ").limit(0)
    return search.autocomplete(typed, songs, n)
