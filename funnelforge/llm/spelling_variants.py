"""Groups spelling variants: words one edit apart, and the frequent form that a rare word stands for.

All words form a trie, kept as a distributed table of edges.  The search keeps
a frontier of states, each a word with its place in the trie, and moves it
down by joins with the edges.  A state may leave the path of its word once, by
another letter or by one more letter; after that it must follow the rest of
the word.  States that arrive at the end of a word have found a neighbour.

Every edge names one of the words below it.  A state compares itself with that
word and goes straight to the node where the two part, so long words need no
more rounds than short ones.  An edge also has a small filter of what can
follow it, which ends most states before they are stored.

An edit lies in one half of a word, so there are two tries, one of words read
forwards and one of words read backwards, and states leave the path only in
the second half of what they read: never near the root, where all words meet.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.tables import store
from funnelforge.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_TEXT_CHUNK = 1 << 20


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of letters of all texts, A-Z lower-cased, that are long and frequent enough."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column("text"):
                counts.update(runs.findall(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    spelled = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return spelled.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Names:
    """Names of any part of ``words`` by a hash of its letters."""

    def __init__(self, words: list[str]) -> None:
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        powers = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(len(points), base, np.uint64)))
        self.down = powers(pow(_BASE, -1, 2**64))
        self.sums = np.append(np.uint64(0), np.cumsum(mix(points + np.uint64(1)) * powers(_BASE)[:-1], dtype=np.uint64))
        self.letters = np.append(points, np.uint64(0)).astype(np.int64)

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The name of the letters from ``first`` to before ``end``, counted over all words."""
        return mix((self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64)).astype(np.int64)

    def node(self, word: np.ndarray, depth: np.ndarray, backwards: np.ndarray) -> np.ndarray:
        """The node of the trie where ``depth`` letters of ``word`` have been read."""
        first, end = self.start[word], self.start[word] + self.length[word]
        return np.where(backwards, ~self(end - np.where(backwards, depth, 0), end), self(first, first + np.where(backwards, 0, depth)))


def word_steps(words: list[str]) -> dict[str, np.ndarray]:
    """The steps of every word through the later half of both tries.

    ``word`` is the index of the word, ``backwards`` the trie, ``depth`` the
    number of letters read before the step and ``node`` where they lead.
    ``letter`` is the letter read, 0 at the end of the word.  ``rest`` names
    what follows the letter, ``rest_before`` the letter and what follows it.
    ``late`` is false for the one step before the later half, which only words
    that are a letter shorter need.
    """
    names = Names(words)
    tries = []
    for backwards in (False, True):
        half = names.length - names.length // 2 if backwards else names.length // 2
        low = np.maximum(half - 1, 0)
        count = names.length - low + 1
        word = np.repeat(np.arange(len(words)), count)
        depth = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + low[word]
        length, first = names.length[word], names.start[word]
        end, after = first + length, np.minimum(depth + 1, length)
        if backwards:
            rest, rest_before, letter = names(first, end - after), names(first, end - depth), names.letters[end - after]
        else:
            rest, rest_before, letter = names(first + after, end), names(first + depth, end), names.letters[first + depth]
        side = np.full(len(word), backwards)
        step = {"node": names.node(word, depth, side), "letter": np.where(depth == length, 0, letter), "rest": rest, "rest_before": rest_before}
        tries.append(step | {"word": word, "backwards": side, "depth": depth, "late": depth >= half[word]})
    return {c: np.concatenate([t[c] for t in tries]) for c in tries[0]}


def _steps(words: DataFrame) -> DataFrame:
    """The steps of all words, by ``word_id``."""
    columns = ("backwards", "depth", "late", "node", "letter", "rest", "rest_before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("word_id").to_numpy(), batch.column("word").to_pylist()
            at = 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and (to == at or size + len(texts[to]) <= _TEXT_CHUNK):
                    size += len(texts[to])
                    to += 1
                steps = word_steps(texts[at:to])
                values = [ids[at:to][steps["word"]], *(steps[c] for c in columns)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["word_id", *columns])
                at = to

    schema = "word_id long, backwards boolean, depth long, late boolean, node long, letter long, rest long, rest_before long"
    return words.select("word_id", "word").mapInArrow(run, schema)


def _common(a: str, b: str) -> int:
    """How many letters ``a`` and ``b`` have in common from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _parted(states: DataFrame) -> DataFrame:
    """Move each state to where its word and the one of its edge part.

    A word's place is ``behind`` letters behind the depth in the trie.  Where
    nothing parts them, ``near_id`` is the other word; else ``node`` and
    ``letter`` tell which edge the state needs next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            behind, depth = (batch.column(c).to_numpy() for c in ("behind", "depth"))
            backwards = batch.column("backwards").to_numpy(zero_copy_only=False)
            others, letters, parted = batch.column("other").to_pylist(), [], []
            for word, other, back, lag, at in zip(batch.column("word").to_pylist(), others, backwards, behind, depth, strict=True):
                mine, its = (word[::-1], other[::-1]) if back else (word, other)
                mine = mine[at - lag :]
                same = _common(mine, its[at:])
                letters.append(ord(mine[same]) if same < len(mine) else 0)
                parted.append(at + same if same < max(len(mine), len(its) - at) else -1)
            parted = np.array(parted, np.int64)
            node = Names(others).node(np.arange(len(others)), np.maximum(parted, 0), backwards)
            near = pa.array(batch.column("only").to_numpy(), mask=parted >= 0)
            columns = [batch.column("word_id"), near, batch.column("backwards"), batch.column("behind"), pa.array(node), pa.array(letters, pa.int64()), pa.array(parted)]
            yield pa.RecordBatch.from_arrays(columns, ["word_id", "near_id", "backwards", "behind", "node", "letter", "depth"])

    return states.mapInArrow(run, "word_id long, near_id long, backwards boolean, behind long, node long, letter long, depth long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of ``words`` (``word, n``) that differ by one letter inserted, deleted or replaced.

    Both orders of a pair are returned.  Words must be distinct.
    """
    words = words.select("word", "n", F.xxhash64("word").alias("word_id"))
    # Edges are made and left where the steps of their node lie.
    steps = _steps(words).repartition("node")
    bit = "shiftleft(1L, cast(rest & 63 as int))"
    follows = [F.expr(f"bit_or(if((rest >> 6) & 3 = {k}, {bit}, 0L))").alias(f"follows{k}") for k in range(4)]
    edges = steps.groupBy("node", "letter").agg(F.count(F.lit(1)).alias("below"), F.min("word_id").alias("only"), F.min("rest").alias("only_rest"), *follows)

    # Leave the path: by another letter in place of the word's own, or by one more letter before it.
    replaced = F.struct(F.lit(0).cast("long").alias("behind"), F.col("rest").alias("to_come"))
    inserted = F.struct(F.lit(1).cast("long").alias("behind"), F.col("rest_before").alias("to_come"))
    ways = F.when(F.col("letter") == 0, F.array(inserted)).otherwise(F.array(replaced, inserted))
    aside = edges.where("letter != 0").withColumnRenamed("letter", "other")
    left = steps.where("late").join(aside, "node").where("letter != other")
    left = left.select("word_id", "backwards", "depth", "below", "only", "only_rest", *[f"follows{k}" for k in range(4)], F.inline(ways))
    may_follow = F.expr("((case (to_come >> 6) & 3 when 0 then follows0 when 1 then follows1 when 2 then follows2 else follows3 end) >> cast(to_come & 63 as int)) & 1") == 1
    left = left.where(F.when(F.col("below") == 1, F.col("only_rest") == F.col("to_come")).otherwise(may_follow))
    states = store(left.select("word_id", "backwards", "behind", (F.col("depth") + 1).alias("depth"), "only"), "left")
    edges = store(edges.select("node", "letter", "only"), "edges")

    found = None
    named = words.select("word_id", "word")
    others = words.select(F.col("word_id").alias("only"), F.col("word").alias("other"))
    while not states.isEmpty():
        moved = store(_parted(states.join(named, "word_id").join(others, "only")), "frontier")
        ended = moved.where("near_id is not null").select("word_id", "near_id", "behind")
        found = ended if found is None else found.union(ended)
        states = moved.where("near_id is null").join(edges, ["node", "letter"]).select("word_id", "backwards", "behind", "depth", "only")
    if found is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)

    # Replaced letters are found from both sides, inserted ones from the shorter word only.
    both = F.when(F.col("behind") == 0, F.array(F.struct("word_id", "near_id"))).otherwise(
        F.array(F.struct("word_id", "near_id"), F.struct(F.col("near_id").alias("word_id"), F.col("word_id").alias("near_id")))
    )
    pairs = found.select(F.inline(both)).distinct()
    other = words.select(F.col("word_id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Names are hashes, so the words themselves decide.
    pairs = pairs.join(other, "near_id").join(words, "word_id").where(F.levenshtein("word", "near", 1) == 1)
    return pairs.select("word", "n", "near", "near_n")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of every word of the texts.

    Words are the longest runs of Latin letters of ``text``, A-Z lower-cased,
    with at least ``min_length`` letters and ``min_count`` occurrences (``n``).
    Two words are near if one letter inserted, deleted or replaced turns one
    into the other; ``n_near`` counts them.  A word's ``form`` is its most
    frequent near word, the first in code-point order among equals, if that is
    at least ``ratio`` times as frequent, else null.  ``root`` is where the
    forms lead to in the end, the word itself if it has none.

    Null and empty texts have no words; every row counts, repeated ones too;
    other columns are ignored; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = store(count_words(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    known = store(known, "forms")

    # Forms grow by ``ratio`` at every step, which bounds their number; following twice as many each time takes few joins.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    most = known.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
