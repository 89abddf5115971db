"""Encoding whole texts with a ``tokenizers`` file at the cost of their distinct words.

Pre-tokenisation always begins a new pre-token where white space begins or a
sign follows a letter, and nothing to the left of that place matters for what
follows.  So texts can be cut there, and each distinct piece needs encoding
only once.  The pieces are
found, told apart and put together again as whole Arrow and numpy columns;
only distinct ones become Python strings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_AT_ONCE = 10_000  # pieces in one call, which bounds the library's working memory

#: Stands between pieces that are encoded together: an id of its own, which no piece without a 0 can have.
_BETWEEN = " 0"
_JOINS = re.compile(r"(?:[ \n][^\s0]|[A-Za-z.,])[^\s0]*").fullmatch


def _bytes_table(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_SPACE = _bytes_table(*range(9, 14), *range(28, 33))
_LETTER = _bytes_table(*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_SIGN = _bytes_table(*b"!\"#$%&()*+,-./0123456789:;<=>?@[\\]^_`{|}~")
#: First bytes of the UTF-8 characters among which are the other kinds of white space.
_MAYBE_SPACE = _bytes_table(0xC2, 0xE1, 0xE2, 0xE3)


def _cut(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of consecutive UTF-8 texts begin.

    They begin at each text, at a space or line end after another character,
    and at a digit or sign after a letter of A to Z.
    """
    begins = (data == 32) | (data == 10)
    begins[1:] &= ~_SPACE[data[:-1]]
    wide = np.flatnonzero(_MAYBE_SPACE[data])
    after = wide + np.where(data[wide] == 0xC2, 2, 3)
    begins[after[after < len(data)]] = False
    begins[1:] |= _SIGN[data[1:]] & _LETTER[data[:-1]]
    begins[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Token ids of texts.

    ``max_chars`` bounds the memory for known pieces, not what can be encoded.
    """

    def __init__(self, path: str, max_chars: int = 4_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        (self._between,) = self._tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self._max = max_chars
        self._forget()

    def _forget(self) -> None:
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__  # a new piece gets the next number
        self._first, self._size, self._chars = np.empty(0, np.int64), np.empty(0, np.int64), 0
        self._ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each text has with it.

        No special tokens are added, and their names in a text are ordinary
        text.  A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds -= bounds[0]
        cuts = _cut(data, bounds[:-1])
        ends = np.append(cuts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        number = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        size = self._size[number]
        done = np.append(0, np.cumsum(size))
        text_ends = done[np.searchsorted(cuts, bounds[1:])]
        # Each id's place among the known ones, then the end ids between the texts.
        ids = self._ids[np.repeat(self._first[number] - done[:-1], size) + np.arange(done[-1])]
        return np.insert(ids, text_ends, end_id), np.diff(text_ends, prepend=0) + 1

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The numbers of distinct pieces, whose ids are known afterwards."""
        if self._chars > self._max:
            self._forget()
        numbers = np.fromiter(map(self._number.__getitem__, pieces), np.int64, len(pieces))
        new = [pieces[i] for i in np.flatnonzero(numbers >= len(self._size))]
        for i in range(0, len(new), _AT_ONCE):
            self._learn(new[i : i + _AT_ONCE])
        return numbers

    def _learn(self, new: list[str]) -> None:
        joined = np.fromiter((_JOINS(p) is not None for p in new), bool, len(new))
        size = np.empty(len(new), np.int64)
        together, size[joined] = self._together([new[i] for i in np.flatnonzero(joined)])
        found = self._tokenizer.encode_batch_fast([new[i] for i in np.flatnonzero(~joined)], add_special_tokens=False)
        size[~joined] = [len(e.ids) for e in found]
        first = np.empty(len(new), np.int64)
        order = np.append(np.flatnonzero(joined), np.flatnonzero(~joined))
        first[order] = len(self._ids) + np.cumsum(size[order]) - size[order]
        self._ids = np.concatenate([self._ids, together, *(np.array(e.ids, np.uint32) for e in found)])
        self._first, self._size = np.append(self._first, first), np.append(self._size, size)
        self._chars += sum(map(len, new))

    def _together(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of pieces that are encoded as one text, which costs half as much as one by one."""
        text = "".join([p + _BETWEEN for p in pieces])
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        between = ids == self._between
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process, which keeps its pieces from task to task."""
    return PieceEncoder(path)


def slices(texts: pa.Array, size: int = 2_000_000):
    """Ranges (start, end) of consecutive texts with about so many bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = min(len(texts), int(np.searchsorted(ends, before + size)) + 1)
        yield start, end
        start = end
