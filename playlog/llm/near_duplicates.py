"""N-gram Jaccard join of whole texts with PartEnum signatures.

A text's set holds its distinct shingles of five words; words are what stands
between ASCII white space, with A-Z lower-cased. Two texts link when their sets'
Jaccard similarity is at least 0.8. Shingles are 64-bit hashes.

**Signatures.** Sets of sizes a and b that link differ in at most (a + b) / 9
features, so a set of size a differs from any partner in at most k = a / 4. The
feature domain is cut into more than k parts; at most k parts can differ, so at least
one part holds the same features in both sets, and its content is a signature they
share. Sets of one size band use the same parts, and sets near the upper end of a band
also have the parts of the next one. Sets under ``SMALL`` shingles use every shingle as a
part of its own.

First the k + 1 parts with the most shingles are looked at. A text that shares none of them
with another text links with none and is left out.

The contents of all parts of the other texts are counted. Of its parts a set enumerates only the
k + 1 whose contents the fewest texts hold, ties by content. Linked sets agree on more
parts than either leaves out, so the first part they agree on is enumerated by both, and
no link is lost. What no other text holds is no candidate, so a text needs comparing only if
others hold nearly all of its parts. A license or a repeated passage doesn't make texts
meet, nor do the phrases that texts share by chance, however many texts there are.

**Links.** All texts with a signature are first compared with the smallest id among
them, not with each other. Where that leaves a signature's other texts in several
components, those texts form a family with all that they share signatures with, and
families are compared in blocks, every two blocks in a task that returns just enough
links to connect what is linked. So every pair that shares a signature is either compared
or already connected, and no table of pairs grows with the square of a group.
Comparisons use the whole texts.

Null texts, empty texts and texts of white space have an empty set and link with
nothing. Texts with fewer than five words have one shingle, the whole sequence. Rows
that share an id count as one document with all their links. Rows with a null id link
with nothing and have a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlog.functions.components import components
from playlog.llm.exact_dedup import bloom_filter, mark_found
from playlog.sources.checkpoints import cut_lineage, stored_once
from playlog.sources.tables import table_path

WORDS = 5
#: Size under which every shingle is a part of its own.
SMALL = 32
#: Text in a block of a family, what a text counts besides its bytes, and shingles at once.
BLOCK_BYTES, DOC_BYTES, COLUMNS = 2 << 20, 2048, 4096

_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them stay distinct."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    wide = min(WORDS, len(words))
    count = len(words) - wide + 1
    total = np.full(count, wide, dtype=np.uint64)
    for k in range(wide):
        total += hashes[k : k + count] * _ODD[k]
    total = np.sort(_mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= 80 * (len(a) + len(b) - both)


def band(size: int) -> int:
    """The band of a set size: 0, or the power of two of parts in the domain."""
    if size < SMALL:
        return 0
    return max(1, (3 * (size // 4 + 1) // 2 - 1).bit_length())


def parts(features: np.ndarray) -> list[tuple[int, np.ndarray, int]]:
    """For each band of a set: the band, the contents of its parts, fullest first, and how many may be left out."""
    size, out = len(features), []
    if size < 4:  # only equal sets are similar enough
        return [(0, features[:1], 0)]
    for bits in sorted({band(size), band(size * 5 // 4)}):
        if not bits:
            out.append((0, features, size - size // 5 - 1))
            continue
        part = (features >> np.uint64(64 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        contents = _mix(np.add.reduceat(_mix(features + np.uint64(bits)), starts))
        contents = contents[np.lexsort((contents, -np.diff(np.append(starts, size))))]
        count = size // 4 + 1
        if len(starts) < count:  # parts without any shingle are contents too, and come last
            empty = np.setdiff1d(np.arange(1 << bits), part).astype(np.uint64)
            blank = np.sort(_mix(empty + np.uint64(bits << 32)))
            contents = np.append(contents, blank[: count - len(starts)])
        out.append((bits, contents, len(contents) - count))
    return out


def signatures(features: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What any set similar enough to ``features`` shares at least one of, if ``common`` contents come last.

    This is the choice for one set; :func:`shared_signatures` makes it for all texts by their counts.
    """
    out = []
    for _, contents, spare in parts(features):
        order = np.lexsort((contents, np.isin(contents, common)))
        out.append(contents[order[: len(contents) - spare]])
    return np.concatenate(out)


def _per_text(texts: DataFrame, columns: str, row) -> DataFrame:
    """Rows made from each ``(doc_id, text)`` by ``row(doc_id, shingles(text))``, as arrays by column."""
    types = [{"bigint": pa.int64()}[c.split()[1]] for c in columns.split(", ")]
    names = [c.split()[0] for c in columns.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = [row(i.as_py(), shingles(t.as_py())) for i, t in zip(part["doc_id"], part["text"], strict=True)]
                arrays = [np.concatenate(c) for c in zip(*made, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types, strict=True)], names)

    return texts.select("doc_id", "text").mapInArrow(rows, columns)


def text_sets(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and two hashes that tell different sets apart."""

    def row(doc_id, own):
        sums = (int(_mix(own + c).sum() if len(own) else 0) for c in _ODD[:2])
        return [doc_id], [len(own)], *([s - (s >> 63 << 64)] for s in sums)

    return _per_text(texts, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint", row)


def text_parts(texts: DataFrame) -> DataFrame:
    """One row for the content of each part of each text: ``signature``, ``doc_id``, ``choice``.

    ``choice`` is one number for each text and band. Its lower 32 bits say how many of the parts may be left out.
    """

    def row(doc_id, own):
        if not len(own):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        mark = int(np.bitwise_xor.reduce(own))
        found = parts(own)
        choices = [((mark + bits & 0x7FFFFFFF) << 32) + spare for bits, _, spare in found]
        contents = np.concatenate([c for _, c, _ in found]).view(np.int64)
        return contents, np.full(len(contents), doc_id), np.repeat(choices, [len(c) for _, c, _ in found])

    return _per_text(texts, "signature bigint, doc_id bigint, choice bigint", row)


def may_link(texts: DataFrame) -> DataFrame:
    """The texts that share one of their k + 1 fullest parts with another text, and few others.

    "Fullest first" is an order of contents that needs no counts, so linked texts always share such a part.
    """

    def row(doc_id, own):
        kept = [c[: len(c) - spare] for _, c, spare in parts(own)] if len(own) else [own]
        contents = np.concatenate(kept).view(np.int64)
        return contents, np.full(len(contents), doc_id)

    alike = Window.partitionBy("signature")
    held = _per_text(texts, "signature bigint, doc_id bigint", row).withColumn("texts", F.count(F.lit(1)).over(alike))
    return _wanted(cut_lineage(held.where("texts > 1").select(F.col("doc_id").alias("id")).distinct()), texts)


def shared_signatures(texts: DataFrame) -> DataFrame:
    """``signature``, ``doc_id`` and ``hub``, the smallest id with that signature, where several texts enumerate it."""
    alike = Window.partitionBy("signature")
    held = text_parts(texts).withColumn("texts", F.count(F.lit(1)).over(alike)).where("texts > 1")
    most_held = Window.partitionBy("doc_id", "choice").orderBy(F.desc("texts"), "signature")
    enumerated = held.withColumn("place", F.row_number().over(most_held)).where("place > (choice & 4294967295)")
    return (
        enumerated.select("signature", "doc_id")
        .withColumn("hub", F.min("doc_id").over(alike))
        .withColumn("last", F.max("doc_id").over(alike))
        .where("hub <> last")
        .drop("last")
    )


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts link. Only texts of some pair are shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = _wanted(ids, texts)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last, own = None, None
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, own = a, shingles(text_a)
                keep.append(linked(own, shingles(text_b)))
            yield batch.loc[keep, ["a", "b"]]

    return (
        pairs.join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(wanted.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInPandas(check, "a bigint, b bigint")
    )


def _wanted(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts with one of the ``id`` values, and few others, without a shuffle."""
    words = bloom_filter(ids.select(F.xxhash64("id").alias("key")), "key")
    return mark_found(texts.withColumn("key", F.xxhash64("doc_id")), "key", words).where("maybe_found")


def connecting_links(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets, as many as it takes to connect all that are linked."""
    sizes = np.array([len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = (np.cumsum(count > 1) - 1)[place]  # a shingle of one set is in no intersection
    owner, column = owner[count[place] > 1], column[count[place] > 1]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        at = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[owner[at], column[at] - first] = 1
        both += held @ held.T
    near = (both > 0) & (100 * both >= 80 * (sizes[:, None] + sizes - both))
    links, open_ = [], set(range(len(sets)))
    while open_:
        todo = [open_.pop()]
        for a in todo:
            new = [b for b in np.flatnonzero(near[a]).tolist() if b in open_]
            open_.difference_update(new)
            links += [(ids[a], ids[b]) for b in new]
            todo += new
    return links


def linked_within(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever is linked within each family of texts.

    ``families`` has ``node`` and ``component``, the family's smallest id. A family is
    dealt into blocks of bounded size, and every two blocks are compared in a task.
    """
    first = families.select(F.col("component").alias("node"), "component").distinct()
    members = families.unionByName(first).withColumnRenamed("node", "doc_id")
    wanted = _wanted(members.select(F.col("doc_id").alias("id")), texts).select("doc_id", "text")
    texts_of = cut_lineage(members.join(wanted, "doc_id"))
    size = F.octet_length("text") + DOC_BYTES
    blocks = texts_of.groupBy("component").agg(F.ceil(F.sum(size) / BLOCK_BYTES).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    held = (
        texts_of.join(blocks, "component")
        .groupBy("component", "blocks", block.alias("block"))
        .agg(F.collect_list(F.struct("doc_id", "text")).alias("docs"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    )
    met = held.groupBy("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(
        F.flatten(F.collect_list("docs")).alias("docs")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for docs in batch["docs"]:
                links = connecting_links([d["doc_id"] for d in docs], [shingles(d["text"]) for d in docs])
                yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return met.select("docs").mapInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    all_texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    texts = all_texts.where("doc_id is not null")
    sets = cut_lineage(text_sets(texts))
    full = sets.where("n_shingles > 0")
    equal = full.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    equal = stored_once(equal.where("a <> last").drop("last"))  # so that the join can split a large group
    copies = full.join(equal, ["set_1", "set_2"]).select("a", F.col("doc_id").alias("b")).where("a <> b")
    copies = cut_lineage(copies)

    # Of equal sets only the smallest id goes on.
    later = mark_found(
        texts.withColumn("key", F.xxhash64("doc_id")), "key", bloom_filter(copies.select(F.xxhash64("b").alias("key")), "key")
    )
    maybe = later.where("maybe_found").join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    single = later.where("not maybe_found").unionByName(maybe).select("doc_id", "text")

    shared = cut_lineage(shared_signatures(may_link(single).select("doc_id", "text")))
    tested = cut_lineage(shared.where("hub <> doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = cut_lineage(verified(tested, texts))

    grouped = shared.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "signature", "doc_id", "hub", F.coalesce("component", "doc_id").alias("component")
    )
    untested = grouped.where("hub <> doc_id")  # the hub has been compared with all the others
    several = untested.groupBy("signature").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("doc_id").alias("a")
    )
    apart = untested.join(several.where("x <> y").select("signature", "a"), "signature")
    families = components(apart.select("a", F.col("doc_id").alias("b")))
    more = cut_lineage(linked_within(families, texts))

    found = components(copies.unionByName(links).unionByName(more)).withColumnRenamed("node", "doc_id")
    known = sets.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    unnamed = all_texts.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("bigint").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    return known.unionByName(unnamed)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all ``documents`` by near-duplicate links between their whole texts."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
