"""Words of texts: runs of characters other than space and the control characters tab to carriage return.

Two forms of one definition: column expressions, and numpy functions that
hash the words of a whole Arrow batch at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_PATTERN = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_PATTERN), "")


def split_words(text: str) -> list[str]:
    """The words of one Python string."""
    for c in SEPARATORS[1:]:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])
_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of the words of texts, A-Z lower-cased.

    A word's hash is a polynomial of its bytes, read from running sums over
    the text, so the cost per byte is a few numpy operations.
    """

    def __init__(self) -> None:
        self._grow(_CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        self.up = _powers(_BASE, n + 1)
        self.down = _powers(pow(_BASE, -1, 2**64), n + 1)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all words, index of each text's first word, with the total at the end)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        hashes, firsts, total, at = [], [], 0, 0
        while at < len(texts):
            # as many whole texts as fit a chunk, one at least
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK_BYTES, side="right")) - 1)
            to = min(to, len(texts))
            got, first = self._chunk(data[offsets[at] : offsets[to]], offsets[at:to] - offsets[at])
            hashes.append(got)
            firsts.append(first + total)
            total += len(got)
            at = to
        return (
            np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
            np.concatenate([*firsts, [total]]).astype(np.int64),
        )

    def _chunk(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, np.uint64), np.zeros(len(text_starts), np.int64)
        if len(data) >= len(self.up):
            self._grow(len(data))
        apart = np.empty(len(data) + 1, dtype=bool)  # whether a word ends before this byte
        apart[0] = apart[-1] = True
        separator = _IS_SEPARATOR[data]
        apart[1:-1] = separator[:-1]
        starts_here = apart[:-1].copy()
        inner = text_starts[text_starts < len(data)]
        starts_here[inner] = True
        starts = np.flatnonzero(starts_here & ~separator)
        ends_here = np.append(separator[1:], True)
        ends_here[inner[inner > 0] - 1] = True
        ends = np.flatnonzero(ends_here & ~separator) + 1
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUE[_LOWER[data]] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), np.searchsorted(starts, text_starts)
