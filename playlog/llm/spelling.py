"""Spelling variants: words one inserted, deleted or replaced letter apart.

The words of a corpus form two tries, one read forwards and one backwards, whose nodes are
numbered. A word passes a forward node for each of its beginnings and a backward node
for each of its ends, so a pair of integers names a word with a gap: two words with the same pair
around one skipped letter differ in that letter, and a word whose pair without a gap equals
another's pair around a skipped letter is that word with one letter less. Grouping these
pairs gives exactly the near words, without comparing any two spellings. No
group is larger than the alphabet plus one.

Nodes are numbered in one pass over the sorted words of each partition. A node that
words of several partitions may pass is a beginning of some partition's first word and is numbered by
that word; the driver holds one word per partition.

A word's form is its near word that occurs most often, if it occurs at least ``FACTOR`` times as often
as the word itself; ties go to the smallest in code-point order. Its root is
where the chain of forms ends. Counts at least double from form to form, so chains are
short and have no rings.

Words are runs of Latin letters with A-Z lower-cased. They are counted in
every batch of texts before anything is shuffled. Null and empty texts have no words, repeated rows
count as often as they occur, texts and words may have any length, and an empty table
gives an empty result. Other columns of the input don't matter.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.sources.checkpoints import cut_lineage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters that a word has at least.
MIN_LETTERS = 5
#: Times that a word occurs at least.
MIN_COUNT = 3
#: Times as often as a word its form has to occur.
FACTOR = 2
#: Places for the numbers that one partition gives.
PARTITION_BITS = 40


def lower_ascii(text: str) -> str:
    """The text with only A-Z lower-cased."""
    return text.encode().lower().decode()


def word_counts(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all words that count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                counts.update(LETTERS.findall(lower_ascii(text.as_py() or "")))
            long = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            words, times = zip(*long, strict=True) if long else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times, pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def number_nodes(words: DataFrame, word_col: str) -> DataFrame:
    """Sort by a distinct string column; add ``rank`` and ``nodes``.

    ``rank`` increases with the string. ``nodes`` holds the number of the trie node of each
    beginning of the string, from the empty one to the whole string.
    """
    ordered = cut_lineage(words.repartitionByRange(word_col).sortWithinPartitions(word_col))
    firsts = sorted(r[0] for r in ordered.groupBy(F.spark_partition_id()).agg(F.min(word_col).alias("first")).select("first").collect())
    schema = ordered.withColumn("rank", F.lit(0).cast("bigint")).withColumn("nodes", F.array().cast("array<bigint>")).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders, given, rank = None, 0, 0
        previous, path = "", [0]
        for batch in batches:
            ranks, paths = [], []
            for word in batch[word_col].to_pylist():
                if borders is None:
                    at = bisect_right(firsts, word) - 1
                    borders = firsts[at : at + 2]
                    given = rank = at << PARTITION_BITS
                path = path[: len(os.path.commonprefix((previous, word))) + 1]
                shared = max(len(os.path.commonprefix((border, word))) for border in borders)
                for length in range(len(path), len(word) + 1):
                    if length <= shared:
                        path.append(-(bisect_left(firsts, word[:length]) << PARTITION_BITS | length))
                    else:
                        given += 1
                        path.append(given)
                ranks.append(rank)
                paths.append(path)
                previous, rank = word, rank + 1
            added = [pa.array(ranks, pa.int64()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "rank", "nodes"])

    return ordered.mapInArrow(number, schema)


def _gaps(word: Column, before: Column, after: Column) -> Column:
    """The node pairs of a word: around each of its letters, and at each place between letters.

    ``once`` marks the last of equal letters in a row, as skipping any of them gives the same word.
    """
    length = F.length(word)

    def skipped(i: Column) -> Column:
        once = word.substr(i + 1, F.lit(1)) != word.substr(i + 2, F.lit(1))
        return F.struct(before[i].alias("before"), after[length - 1 - i].alias("after"), F.lit(False).alias("whole"), once.alias("once"))

    def between(i: Column) -> Column:
        return F.struct(before[i].alias("before"), after[length - i].alias("after"), F.lit(True).alias("whole"), F.lit(False).alias("once"))

    return F.concat(F.transform(F.sequence(F.lit(0), length - 1), skipped), F.transform(F.sequence(F.lit(0), length), between))


def near_words(words: DataFrame) -> DataFrame:
    """``rank``, ``n_near`` and ``best`` for each word that has near ones.

    ``words`` has ``word``, ``n``, ``rank``, ``nodes`` and ``ends``, the nodes of the reversed word.
    ``best`` is the near word that occurs most often, as its ``n`` and negative rank.
    """
    rows = words.select(
        F.struct("n", (-F.col("rank")).alias("place")).alias("own"),
        F.explode(_gaps(F.col("word"), F.col("nodes"), F.col("ends"))).alias("gap"),
    )
    groups = (
        rows.groupBy("gap.before", "gap.after")
        .agg(F.sort_array(F.collect_list(F.struct("own", "gap.whole", "gap.once")), asc=False).alias("all"))
        .where(F.size("all") > 1)
        .select(
            "all",
            F.filter("all", lambda m: ~m["whole"]).alias("skipped"),
            F.filter("all", lambda m: m["once"]).alias("longer"),
            F.get(F.filter("all", lambda m: m["whole"]), F.lit(0)).alias("whole"),
        )
    )
    member = groups.select(F.explode("all").alias("m"), "skipped", "longer", "whole")
    most = F.get("skipped", F.lit(0))["own"]
    replaced = F.when(most == F.col("m.own"), F.get("skipped", F.lit(1))["own"]).otherwise(most)
    shorter = F.when(F.col("m.once"), F.col("whole.own"))
    found = member.select(
        F.col("m.own").alias("own"),
        F.when(F.col("m.whole"), F.size("longer"))
        .otherwise(F.size("skipped") - 1 + shorter.isNotNull().cast("int"))
        .alias("n_near"),
        F.when(F.col("m.whole"), F.get("longer", F.lit(0))["own"]).otherwise(F.greatest(replaced, shorter)).alias("best"),
    )
    return (
        found.where("n_near > 0")
        .groupBy((-F.col("own.place")).alias("rank"))
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``rank`` and ``root``, where the chain of ``form`` ends; chains halve in each round."""
    current = cut_lineage(forms.select("rank", F.col("form").alias("root")))
    while True:
        further = current.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        jumped = cut_lineage(current.join(further, "root", "left"))
        current = jumped.select("rank", F.coalesce("next", "root").alias("root"))
        if jumped.where("next is not null").isEmpty():
            return current


def variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``."""
    forwards = cut_lineage(number_nodes(word_counts(docs, text_col), "word"))
    backwards = number_nodes(forwards.select("rank", F.reverse("word").alias("reversed")).withColumnRenamed("rank", "id"), "reversed")
    words = forwards.join(backwards.select(F.col("id").alias("rank"), F.col("nodes").alias("ends")), "rank")
    plain = forwards.select("rank", "word", "n")
    near = plain.join(near_words(words), "rank", "left").withColumn(
        "form", F.when(F.col("best.n") >= FACTOR * F.col("n"), -F.col("best.place"))
    )
    near = cut_lineage(near.select("rank", "word", "n", "n_near", "form"))
    chains = near.where("form is not null").select("rank", "form")
    named = [
        plain.select(F.col("rank").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
        for name in ("form", "root")
    ]
    joined = near.join(_roots(chains), "rank", "left").join(named[0], "form", "left").join(named[1], "root", "left")
    return joined.select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        "form_n",
    )
