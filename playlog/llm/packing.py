"""Best-fit packing of documents into training sequences, kept free of conflicts.

Documents are packed, longest first, into bins of ``capacity`` characters. Each
document goes to the fullest bin that still has room for it and holds neither another
document of its source nor another copy from its duplicate cluster. Bins are ordered by
their residual room and carry a bitmap of sources and one of clusters; the search
starts at the least sufficient residual and goes on to the next until a bin is
compatible. For each frequent source a count per residual tells where a bin without it
exists, so a source with a third of all documents doesn't make the search long.

Documents longer than a bin are cut into pieces that fill bins of their own, and the
rest is packed like a short document. Documents are dealt evenly into groups of about
``GROUP_BYTES`` of text. A group is packed in one task, which also cuts the texts, so
that each text is moved once and no join puts the sequences together.

Null and empty texts take no room and are placed as empty pieces. A null source or
cluster conflicts with nothing. Documents of equal length are packed in the order of their
ids. Every row is packed, repeated rows in different bins. An empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.exact_dedup import normalised
from playlog.sources.tables import table_path

CAPACITY = 16_384
#: Text and rows packed in one task.
GROUP_BYTES, GROUP_ROWS = 32 << 20, 40_000
#: Rows in a group from which a source has counts by residual.
FREQUENT = 64


class Bins:
    """Open bins by residual room, with the sources and clusters in each."""

    def __init__(self, capacity: int, frequent: set[int]):
        self.capacity = capacity
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.room: dict[int, dict[int, list[int]]] = {}  # residual, source bitmap: bins
        self.residuals: list[int] = []
        self.bins_at = np.zeros(capacity + 1, dtype=np.int32)
        self.holding = {source: np.zeros(capacity + 1, dtype=np.int32) for source in frequent}

    def _count(self, number: int, residual: int, change: int) -> None:
        self.bins_at[residual] += change
        for source, at in self.holding.items():
            if self.sources[number] >> source & 1:
                at[residual] += change

    def _candidates(self, size: int, source: int | None):
        """Residuals from ``size`` on, in order, that may hold a compatible bin."""
        if source in self.holding:
            free = self.bins_at[size:] > self.holding[source][size:]
            at = int(free.argmax())
            while at < len(free) and free[at]:
                yield size + at
                rest = free[at + 1 :]
                at += 1 + (int(rest.argmax()) if len(rest) else 0)
        else:
            yield from self.residuals[bisect_left(self.residuals, size) :]

    def find(self, size: int, source: int | None, cluster: int | None) -> tuple[int, int] | None:
        """The tightest compatible bin and its residual."""
        for residual in self._candidates(size, source):
            for bitmap, numbers in self.room[residual].items():
                if source is not None and bitmap >> source & 1:
                    continue
                for number in numbers:
                    if cluster is None or not self.clusters[number] >> cluster & 1:
                        return number, residual
        return None

    def place(self, size: int, source: int | None, cluster: int | None) -> int:
        found = self.find(size, source, cluster)
        if found:
            number, residual = found
            same = self.room[residual]
            same[self.sources[number]].remove(number)
            if not same[self.sources[number]]:
                del same[self.sources[number]]
            if not same:
                del self.room[residual]
                self.residuals.pop(bisect_left(self.residuals, residual))
            self._count(number, residual, -1)
        else:
            number, residual = len(self.sources), self.capacity
            self.sources.append(0)
            self.clusters.append(0)
        self.sources[number] |= 0 if source is None else 1 << source
        self.clusters[number] |= 0 if cluster is None else 1 << cluster
        residual -= size
        if residual not in self.room:
            insort(self.residuals, residual)
        self.room.setdefault(residual, {}).setdefault(self.sources[number], []).append(number)
        self._count(number, residual, 1)
        return number


def _numbers(values: list) -> tuple[list[int | None], set[int]]:
    """Small numbers for values that occur more than once, and those of the frequent ones."""
    counts = Counter(v for v in values if v is not None)
    number = {v: i for i, (v, n) in enumerate(counts.most_common()) if n > 1}
    return [number.get(v) for v in values], {i for v, i in number.items() if counts[v] >= FREQUENT}


def place_all(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents given longest first: ``(document, start, end, bin, slot)`` of each piece."""
    sources, frequent = _numbers(sources)
    clusters, _ = _numbers(clusters)
    out, full, rests = [], 0, []
    for doc, size in enumerate(sizes):
        whole = max(0, (size - 1) // capacity)
        out += [(doc, k * capacity, (k + 1) * capacity, full + k, 0) for k in range(whole)]
        full += whole
        rests.append((whole * capacity - size, doc, whole * capacity))
    bins = Bins(capacity, frequent)
    held: Counter = Counter()
    for room, doc, start in sorted(rests):
        number = bins.place(-room, sources[doc], clusters[doc])
        out.append((doc, start, start - room, full + number, held[number]))
        held[number] += 1
    return out


def pack(
    docs: DataFrame, source: Column, cluster: Column, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """The training sequences, one row for each piece of text in them.

    ``doc_id``, ``start`` and ``end`` say where the piece comes from, ``bin_id`` and ``slot`` where it
    goes, and ``text`` is the piece itself. A sequence is the text of a bin in the order of its slots.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    groups = max(1, -(-rows // GROUP_ROWS), -(-size // GROUP_BYTES))
    dealt = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        text.alias("text"),
        source.alias("source"),
        cluster.alias("cluster"),
        F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("group"),
    )

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.append_column("size", pc.utf8_length(rows["text"]))
        order = pc.sort_indices(rows.select(["size", "id"]), [("size", "descending"), ("id", "ascending")])
        narrow = rows.select(["id", "size", "source", "cluster"]).take(order)
        texts = rows["text"].to_pylist()
        pieces = place_all(*(narrow[c].to_pylist() for c in ("size", "source", "cluster")), capacity)
        doc, start, end, number, slot = (pa.array(c, pa.int64()) for c in zip(*pieces, strict=True))
        cut = [texts[i][a:b] for i, (_, a, b, _, _) in zip(order.take(doc).to_pylist(), pieces, strict=True)]
        return pa.table(
            {
                "doc_id": narrow["id"].take(doc),
                "start": start,
                "end": end,
                "bin_id": pc.add(number, key[0].as_py() << 32),
                "slot": slot,
                "text": pa.array(cut, pa.string()),
            }
        )

    return dealt.groupBy("group").applyInArrow(
        packed, "doc_id bigint, start bigint, end bigint, bin_id bigint, slot bigint, text string"
    )


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack a table of documents; texts equal but for the case of A-Z are one cluster."""
    text = F.col("text")
    cluster = F.when(F.length(text) > 0, F.xxhash64(normalised(text)))
    return pack(docs, F.col("source"), cluster)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 16,384 characters."""
    return pack_texts(spark.read.parquet(table_path(tables_dir, "documents")))
