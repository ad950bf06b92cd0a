"""Encoding with the tokenizers library, each distinct piece of text once.

A tokenizer cuts a text into pieces that never influence each other, mostly
words, and running text repeats its words. So texts are cut into pieces as Arrow
arrays, a few at a time, the library encodes the pieces that the worker doesn't know yet,
and a text is the concatenation of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose pieces are encoded together.
GROUP_BYTES = 1 << 20
#: Distinct pieces from which a worker forgets those it knows and starts anew.
KNOWN_PIECES = 500_000
#: Bytes from which a piece is encoded by itself.
LONG_PIECE = 128
#: Stands between pieces while texts are cut; texts that hold it aren't cut.
CUT = "\x1e"

LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in ``path`` without truncation and padding, once per worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring texts in groups of about ``GROUP_BYTES``."""
    group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
    borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for first, last in zip(borders, borders[1:], strict=False):
        yield texts.slice(first, last - first)


class PieceEncoder:
    """Concatenates the ids of pieces that can be encoded apart.

    ``cut`` puts ``CUT`` between the pieces of each text. Distinct pieces are encoded
    together as one text. Words are told apart again by the marks that the vocabulary gives
    them; between other pieces stands a special token, at which the library cuts a text
    before anything else. ``encode_long`` encodes long pieces and those that may hold a
    special token themselves.
    """

    def __init__(
        self,
        path: str,
        cut: Callable[[pa.Array], pa.Array],
        encode_long: Callable[[str], Iterable[int]] | None = None,
        separator: str = "<|endoftext|>",
    ):
        self.tokenizer, self.cut = load_tokenizer(path), cut
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.encode_long = encode_long or self._encode
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        ends = np.array([t.endswith("</w>") for t in tokens])
        #: Vocabularies mark the last token of a word, or else the first one after a space.
        self.mark_ends = bool(ends.any())
        self.marked = ends if self.mark_ends else np.array([t.startswith("Ġ") for t in tokens])
        self.word, self.between = (f"^[{LATIN}]+$", " ") if self.mark_ends else (f"^ [{LATIN}]+$", "")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 20, self.dtype)
        self.starts = np.zeros(1, np.int64)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _joined(self, pieces: pa.Array, between: str) -> np.ndarray:
        text = between.join(pieces.to_pylist())
        [row] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(row.ids, self.dtype)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        ids = self._joined(words, self.between)
        marks = np.flatnonzero(self.marked[ids])
        borders = np.append(0, marks + 1) if self.mark_ends else np.append(marks, len(ids))
        return ids, np.diff(borders)

    def _others(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(pieces):
            return np.empty(0, self.dtype), np.empty(0, np.int64)
        ids = self._joined(pieces, self.separator)
        between = ids == self.separator_id
        borders = np.concatenate([[-1], np.flatnonzero(between), [len(ids)]])
        return ids[~between], np.diff(borders) - 1

    def _apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self.encode_long(p), self.dtype) for p in pieces.to_pylist()]
        return np.concatenate([np.empty(0, self.dtype), *ids]), np.array([len(i) for i in ids], np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode pieces that aren't known yet; their ids are kept side by side."""
        apart = pc.or_(
            pc.greater(pc.binary_length(pieces), LONG_PIECE), pc.match_substring(pieces, self.separator[0])
        )
        word = pc.and_not(pc.match_substring_regex(pieces, self.word), apart)
        other = pc.invert(pc.or_(word, apart))
        for kind, encode in ((word, self._words), (other, self._others), (apart, self._apart)):
            new = pieces.filter(kind)
            if not len(new):
                continue
            ids, counts = encode(new)
            first = int(self.starts[-1])
            while first + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[first : first + len(ids)] = ids
            self.known.update(zip(new.to_pylist(), range(len(self.known), len(self.known) + len(new)), strict=True))
            self.starts = np.append(self.starts, first + np.cumsum(counts))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """The number under which each of these distinct pieces is known."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        names = pieces.to_pylist()
        places = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        if len(new):
            self._learn(pieces.take(pa.array(new)))
            places[new] = [self.known[names[i]] for i in new]
        return places

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for group in _groups(texts.cast(pa.large_string()).fill_null("")):
            whole = pc.match_substring(group, CUT)
            lists = pc.split_pattern(self.cut(pc.if_else(whole, "", group)), CUT)
            coded = lists.flatten().dictionary_encode()
            piece = self._places(coded.dictionary)[coded.indices.to_numpy()]
            borders = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
            for at, uncut in enumerate(whole.to_pylist()):
                if uncut:
                    yield np.array(self.encode_long(group[at].as_py()), self.dtype)
                    continue
                own = piece[borders[at] : borders[at + 1]]
                first = self.starts[own]
                count = self.starts[own + 1] - first
                ends = np.cumsum(count)
                yield self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1])]
