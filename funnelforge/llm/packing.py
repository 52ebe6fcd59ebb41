"""Packing tokenised documents into fixed windows by minimum bin slack.

Documents are cut at every full window; what is left of each, shorter than a
window, has to share one.  Only the number of remainders of each length
matters for that, and there are fewer lengths than tokens in a window.  So
the packing is planned on this small histogram, whatever the corpus size:
subset-sum dynamic programming on a bit set finds the lengths that fill a
window closest to capacity, and the plan repeats them as often as they last.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.llm.tables import store

#: Words a worker remembers with their token ids; the memory starts anew beyond this.
REMEMBERED_WORDS = 800_000
#: Longer words, such as paragraphs without spaces, are forgotten after the texts that hold them.
REMEMBERED_BYTES = 64
#: Remainders are numbered in groups of about this many.
GROUP_PIECES = 100_000

#: A full stop or comma between a letter and a space, which tokenizers split off.
CLOSING = re.compile(rb"(?<=[a-z])([.,])(?= )")
#: Makes all bytes but ASCII letters, digits and spaces a full stop, to find texts where more than a letter precedes one.
ALIKE = bytes(c if c == 32 or c < 128 and chr(c).isalnum() else 46 for c in range(256))

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


@dataclass(frozen=True)
class Slots:
    """Places for pieces of one length: piece number ``first + i`` goes to window ``window + i // per`` ."""

    length: int
    first: int
    per: int
    window: int
    offset: int


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room`` from below.

    Bit s of the set says that some choice sums to s.  The sets before each
    step are kept, so the choice is read back from the best sum.
    """
    reach, steps, full = 1, [], 1 << room
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies at a time reach every count
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & within
            left -= times
            times *= 2
        if reach & full:
            break
    best, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] = chosen.get(length, 0) + times
            best -= length * times
    return chosen


def plan_windows(histogram: dict[int, int], window: int) -> list[Slots]:
    """Slots for all pieces counted in ``histogram``, the longest first in every window."""
    left = {length: n for length, n in histogram.items() if n > 0}
    used = dict.fromkeys(left, 0)
    slots, next_window = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fill({k: n for k, n in rest.items() if n and k <= window - longest}, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            slots.append(Slots(length, used[length], n, next_window, offset))
            offset += length * n
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        next_window += repeats
    return slots


class WordEncoder:
    """Token ids of texts, as 4-byte little-endian strings, from remembered ids of their words.

    For tokenizers that lower-case their input, treat text between white
    space on its own, split letters from other characters, and mark the last
    token of each run by a suffix.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        suffix = self.encoder.model.end_of_word_suffix
        vocabulary = self.encoder.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def split(text: str) -> list[bytes]:
        """Parts of the text that the tokenizer treats alike wherever they stand."""
        data = text.encode("utf-8", "replace").replace(b"\n", b" ")
        if b"<|" in data:  # special tokens count only as they are written
            return data.split(b" ")
        data = data.lower()
        if b".. " in data.translate(ALIKE):
            data = CLOSING.sub(rb" \1", data)
        else:
            data = data.replace(b". ", b" . ").replace(b", ", b" , ")
        return data.split(b" ")

    def learn(self, parts: set[bytes]) -> None:
        words, others = [], []
        for part in parts:
            word = part.decode()
            (words if word.isalpha() else others).append(word)
        for i in range(0, len(words), 20_000):
            # Letters make one run each, so many words can be encoded in one go and told apart by their last tokens.
            some = words[i : i + 20_000]
            ids = np.array(self.encoder.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(some):
                others += some
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(some, (4 * ends).tolist(), strict=True):
                self.known[word.encode()] = data[start:end]
                start = end
        for i in range(0, len(others), 10_000):
            some = others[i : i + 10_000]
            for word, found in zip(some, self.encoder.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[word.encode()] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        found = [list(map(self.known.get, parts)) for parts in split]
        new = {part for parts, ids in zip(split, found, strict=True) if None in ids for part, i in zip(parts, ids, strict=True) if i is None}
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn(new)
        for parts, ids in zip(split, found, strict=True):
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                ids[at] = self.known[parts[at]]
        for part in new:
            if len(part) > REMEMBERED_BYTES:
                del self.known[part]
        return [b"".join(ids) for ids in found]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that it goes on with the words it knows."""
    return WordEncoder(tokenizer)


def tokenised_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` for every piece of every document.

    ``tokenizer`` is the JSON text of a tokenizer that :class:`WordEncoder`
    can follow.  ``end_id`` closes each document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows: list[tuple] = []
                for row, ids in enumerate(encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((row, start, len(piece) // 4, zlib.crc32(piece), n))
                source, *columns = (pa.array([r[i] for r in rows], pa.int64()) for i in range(5))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(source), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECES}")


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``
    and its place, ``sequence_id`` and ``offset``.  Pieces of a window follow
    one another from offset 0 without a gap.  A null or empty text is its end
    token alone; repeated rows and null ids are packed row by row; other
    columns are ignored; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = store(tokenised_pieces(docs, f.read(), window, end_id), "pieces")
    # Numbers within a length: first within a group of pieces, then from the sizes of the groups before.
    groups = 1 + pieces.count() // GROUP_PIECES
    pieces = pieces.withColumn("piece_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = store(pieces.groupBy("length", "piece_group").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    before = Window.partitionBy("length").orderBy("piece_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    in_group = Window.partitionBy("length", "piece_group").orderBy("doc_id", "start", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(in_group) - 1).join(sizes.drop("n"), ["length", "piece_group"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before"))

    slots = sorted(plan_windows(histogram, window), key=lambda s: (s.length, s.first))
    table = {k: np.array([getattr(s, k) for s in slots], np.int64) for k in ("length", "first", "per", "window", "offset")}
    starts = {length: np.searchsorted(table["length"], [length, length + 1]) for length in histogram}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, number = frame["length"].to_numpy(), frame.pop("number").to_numpy()
            slot = np.empty(len(frame), np.int64)
            for one in np.unique(length):
                low, high = starts[one]
                rows = length == one
                slot[rows] = low + np.searchsorted(table["first"][low:high], number[rows], side="right") - 1
            i, per = number - table["first"][slot], table["per"][slot]
            yield frame.assign(sequence_id=table["window"][slot] + i // per, offset=table["offset"][slot] + i % per * length)

    placed = numbered.select("doc_id", *[p.split()[0] for p in PIECES.split(", ")], "number")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInPandas(place, f"doc_id {kind}, {PIECES}, sequence_id long, offset long")
