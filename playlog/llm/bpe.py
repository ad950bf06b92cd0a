"""Byte-level BPE encoding and decoding of whole texts, however long.

A text is encoded by tree concatenation: its halves, halved again down to leaves of a
few thousand characters, are encoded apart, the leaves of many texts in one batch, and
then joined pairwise. At each join a window around the border is encoded again and grows
until its outer tokens are exactly those that both sides already have there. BPE
decides on neighbouring tokens only, so what lies beyond such an agreement can't
change any more. A window that never agrees ends up covering both halves, which
is the plain encoding.

Within a leaf, text is cut where the pre-tokenizer always starts a new piece, and each distinct piece
is encoded once (see :mod:`playlog.llm.pieces`).

Null counts as the empty text, which has no tokens. Strings of special tokens
inside a text become those tokens, as the library does. Rows aren't combined, so
repeated rows, null ids and columns of any name pass through unchanged. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.pieces import CUT, LATIN, PieceEncoder, load_tokenizer, tokenizer_file
from playlog.sources.tables import table_path

#: Characters of a leaf in the tree.
LEAF_CHARS = 2048
#: Tokens on each side of a border that the first window covers.
WINDOW = 32
#: Tokens at each end of a window that must be those already there.
AGREE = 6

_VISIBLE = r"[^\s\pZ\x0b\x1c-\x1f\x{85}]"


def cut_pieces(texts: pa.Array) -> pa.Array:
    """Cut texts where the pre-tokenizer starts a new piece in any context.

    That is before a single space between visible characters, between a letter and the
    punctuation or line end after it, and after a single line end.
    """
    wide = pc.match_substring_regex(texts, r"[\s\pZ\x0b\x1c-\x1f\x{85}]{2}")
    some = pc.replace_substring_regex(pc.if_else(wide, texts, ""), f"({_VISIBLE}) ({_VISIBLE})", rf"\1{CUT} \2")
    texts = pc.if_else(wide, some, pc.replace_substring(texts, " ", f"{CUT} "))
    texts = pc.replace_substring_regex(texts, f"([{LATIN}])([.,!?;:\n])", rf"\1{CUT}\2")
    return pc.replace_substring_regex(texts, f"({_VISIBLE}\n)({_VISIBLE})", rf"\1{CUT}\2")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextCodec:
    """Encodes texts to ids and decodes ids to texts."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer, self.leaf_chars = load_tokenizer(path), leaf_chars
        self.pieces = PieceEncoder(path, cut_pieces)
        alphabet = byte_alphabet()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = [bytes(alphabet[c] for c in t) for t in tokens]
        self.sizes = np.array([len(t) for t in self.token_bytes])

    def join(self, data: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of ``data`` from those of its two parts."""
        starts = np.append(0, np.cumsum(self.sizes[left]))
        ends = starts[-1] + np.append(0, np.cumsum(self.sizes[right]))

        def inside(at: int) -> bool:
            """Whether a character goes on at this byte."""
            return at < len(data) and data[at] & 0xC0 == 0x80

        width = WINDOW
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            while inside(starts[i]):
                i -= 1
            while inside(ends[j]):
                j += 1
            text = data[starts[i] : ends[j]].decode()
            window = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, left.dtype)
            same_left = not i or np.array_equal(window[:AGREE], left[i : i + AGREE])
            same_right = j == len(right) or np.array_equal(window[-AGREE:], right[j - AGREE : j])
            if same_left and same_right:
                return np.concatenate([left[:i], window, right[j:]])
            width *= 2

    def encode(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """The ids of each text."""
        whole = ["" if t is None else t for t in texts]
        size = self.leaf_chars
        cuts = [[t[a : a + size] for a in range(0, len(t), size)] or [""] for t in whole]
        leaves = self.pieces.encode(pa.array([leaf for own in cuts for leaf in own], pa.large_string()))
        for own in cuts:
            level = [(leaf.encode() if len(own) > 1 else b"", next(leaves)) for leaf in own]
            while len(level) > 1:
                paired = [(a + b, self.join(a + b, x, y)) for (a, x), (b, y) in zip(level[::2], level[1::2], strict=False)]
                level = paired + level[len(paired) * 2 :]
            yield level[0][1]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> TextCodec:
    """The codec of a tokenizer file, kept with its known pieces while the worker lives."""
    return TextCodec(path)


def encode(text: Column, path: str) -> Column:
    """The ids of each text as ``array<int>``."""

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([i.astype("int32") for i in codec(path).encode(batch)], dtype=object)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of each array of ids; a null array gives the empty text."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda i: codec(path).decode([] if i is None else list(map(int, i))))

    return texts(ids)


def round_trip(text: Column, path: str) -> Column:
    """Encode and decode each text; the digests of both, without moving the ids.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    decimals = [str(i).encode() for i in range(load_tokenizer(path).get_vocab_size())]

    def digest(ids: list[int]) -> tuple[int, str, str]:
        joined = b",".join(map(decimals.__getitem__, ids))
        decoded = codec(path).decode(ids).encode()
        return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest()

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(
                [digest(ids.tolist()) for ids in codec(path).encode(batch)], columns=["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return digests(text)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every whole text of ``documents``; digests of ids and text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("coded")).select("doc_id", "coded.*")
