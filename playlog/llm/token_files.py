"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A file set is a folder of Parquet files whose rows are segments. A segment holds
the ids of consecutive documents in one array of 16-bit or 32-bit little-endian
integers, and the ends of its documents as an Elias-Fano sequence: the low bits of
every end packed side by side, the high bits as a unary bit vector, and the
position of every 64th set bit, from which the end of any document is selected
without a table of 64-bit offsets. That takes about 2 + log2(ids / documents) bits
a document.

Documents are ordered by id: boundaries from a size-weighted sample of ids split
them into ranges, each range is sorted within its task, and segments are cut as
the rows stream by, so no task holds more than one segment and one document. Where
a segment starts in the whole sequence is a running sum over one small row per
segment, taken block by block.

Null texts count as empty. Every document ends with the end id, so an empty one
has one id. Null ids come first; rows that repeat an id stay next to each other,
each with its own boundary. An empty table gives an empty file set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.pieces import CUT, LATIN, PieceEncoder, tokenizer_file
from playlog.llm.sharding import sampled_splitters
from playlog.sources.checkpoints import scratch_folder, stored_once
from playlog.sources.tables import table_path

#: Ids from which a segment is closed.
SEGMENT_IDS = 1 << 21
#: Bytes of text in one sorted range.
RANGE_BYTES = 16 << 20
#: Tokens that are passed on together while texts are encoded.
SLICE_IDS = 1 << 18
#: Ranges in one block of the running sum.
BLOCK_RANGES = 4096
#: Set bits between two stored positions of the high bit vector.
SELECT_STEP = 64

SEGMENTS = """range int, number int, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary,
    low_width int, low binary, high binary, selects binary"""


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, low_width: int, low: bytes, high: bytes, selects: bytes, length: int):
        self.low_width, self.length = low_width, length
        self.low, self.high, self.selects = low, high, selects

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        low_bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(width, _pack(low_bits), _pack(high), ones[::SELECT_STEP].astype("<u4").tobytes(), n)

    def _low(self, i: int) -> int:
        first = i * self.low_width
        last = first + self.low_width
        word = int.from_bytes(self.low[first // 8 : (last + 7) // 8], "little")
        return (word >> first % 8) & ((1 << self.low_width) - 1)

    def select(self, i: int) -> int:
        """The ``i``-th value, found from the nearest stored position before it."""
        at = int.from_bytes(self.selects[i // SELECT_STEP * 4 :][:4], "little")
        left = i % SELECT_STEP
        byte = at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return (one - i) << self.low_width | self._low(i)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(_unpack(self.high))[: self.length]
        low = _unpack(self.low)[: self.length * self.low_width].reshape(self.length, self.low_width)
        return (ones - np.arange(self.length) << self.low_width) + low @ (1 << np.arange(self.low_width))


def _cut_words(texts: pa.Array) -> pa.Array:
    """Cut at white space, which the vocabulary drops, and before punctuation.

    Letters are turned to lower case, as the vocabulary does, but for texts that might
    spell a special token then.
    """
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    texts = pc.replace_substring(pc.replace_substring(texts, " ", CUT), "\n", CUT)
    return pc.replace_substring_regex(texts, f"([{LATIN}])([.,!?;:])", rf"\1{CUT}\2")


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path, _cut_words)


def encode_texts(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text under a vocabulary that drops white space, with the end id."""
    encoder = _encoder(path)
    end = encoder.dtype.type(end_id)
    for ids in encoder.encode(texts):
        yield np.append(ids, end)


def _segment(at: int, number: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(docs)
    ends = EliasFano.of(np.cumsum([len(d) for d in docs]))
    row = (at, number, doc_ids, len(ids), ids.itemsize, ids.tobytes(), ends.low_width, ends.low, ends.high, ends.selects)
    types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32())
    names = [column.split()[0] for column in SEGMENTS.split(",")]
    arrays = [pa.array([v], t) for v, t in zip(row, (*types, *[pa.binary()] * 3), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write the ids, in ascending id order, to the folder ``path``."""
    lowest = F.lit(-(2**63)).cast("bigint")
    keyed = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("bigint"), lowest).alias("key"),
        F.col(text_col).alias("text"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("bigint").alias("size"),
    )
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(1, -(-total // RANGE_BYTES))
    splitters = sampled_splitters(keyed, ranges, total)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.searchsorted(splitters, batch["key"].to_numpy(), side="right").astype(np.int32)
            first, held, docs = 0, 0, []

            def rows() -> pa.RecordBatch:
                last = first + len(docs)
                width = pa.array([d.itemsize for d in docs], pa.int32())
                data = pa.array([d.tobytes() for d in docs], pa.binary())
                own = batch.slice(first, len(docs))
                return pa.RecordBatch.from_arrays(
                    [pa.array(places[first:last]), own["key"], own["doc_id"], width, data],
                    ["range", "key", "doc_id", "id_bytes", "ids"],
                )

            for ids in encode_texts(batch["text"], tokenizer, end_id):
                docs.append(ids)
                held += len(ids)
                if held >= SLICE_IDS:
                    yield rows()
                    first, held, docs = first + len(docs), 0, []
            if docs:
                yield rows()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, number, held, doc_ids, docs = None, 0, 0, [], []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("range", "doc_id", "id_bytes", "ids")), strict=True):
                here, doc_id, width, data = (v.as_py() for v in row)
                if docs and (here != at or held >= SEGMENT_IDS):
                    yield _segment(at, number, doc_ids, docs)
                    number, held, doc_ids, docs = number + 1, 0, [], []
                at = here
                doc_ids.append(doc_id)
                docs.append(np.frombuffer(data, f"<u{width}"))
                held += len(docs[-1])
        if docs:
            yield _segment(at, number, doc_ids, docs)

    (
        keyed.select("key", "doc_id", "text")
        .mapInArrow(encoded, "range int, key bigint, doc_id bigint, id_bytes int, ids binary")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "key")
        .mapInArrow(segments, SEGMENTS)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _segment_starts(segments: DataFrame) -> DataFrame:
    """``range``, ``number`` and ``first``: the ids in all segments before each one."""
    sizes = segments.select("range", "number", "n_ids", F.floor(F.col("range") / BLOCK_RANGES).alias("block"))

    def before(window) -> F.Column:
        return F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    blocks = sizes.groupBy("block").agg(F.sum("n_ids").alias("n_ids"))
    blocks = blocks.select("block", before(Window.orderBy("block")).alias("block_first"))
    within = sizes.withColumn("within", before(Window.partitionBy("block").orderBy("range", "number")))
    return within.join(blocks, "block").select("range", "number", (F.col("block_first") + F.col("within")).alias("first"))


def read_token_files(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds its ids as
    little-endian unsigned 32-bit integers. With ``only``, a short list of ids, no other
    documents are taken out of their segments.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    starts = stored_once(_segment_starts(segments))
    if only is not None:
        segments = segments.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, only)).cast("array<bigint>")))
    wanted = None if only is None else frozenset(only)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                doc_ids, first = segment["doc_ids"], segment["first"]
                coded = (segment[k] for k in ("low_width", "low", "high", "selects"))
                borders = EliasFano(*coded, len(doc_ids))
                ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")
                rows, last, end = [], -1, 0
                for at, doc_id in enumerate(doc_ids):
                    if wanted is not None and doc_id not in wanted:
                        continue
                    start = end if last == at - 1 else borders.select(at - 1)
                    last, end = at, borders.select(at)
                    rows.append((doc_id, first + start, end - start, ids[start:end].astype("<u4").tobytes()))
                types = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types)
                )

    return segments.join(starts, ["range", "number"]).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def token_files(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the ids of all ``documents`` to token-id files and read them back.

    Returns each document's place in the sequence and the CRC-32 of its ids.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = scratch_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json", tokenizers), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
