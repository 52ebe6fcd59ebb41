"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature holds ``chunks * width`` values of 16 bits, each the minimum of
one hash function over the word shingles of a text.  Two texts are candidates
when their signatures differ in few values.  To find all such pairs without
comparing all, signatures are split into chunks: if fewer than ``2 * chunks``
values differ, some chunk differs in one value at most.  Every chunk is
therefore indexed once for each place where that one error may be, with the
value there left out, and such a pair meets under at least one of these keys.

Texts that meet, directly or through others, form a family.  Inside a family
the links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.components import connected_components
from funnelforge.llm.tables import store
from funnelforge.llm.words import WordHasher, mix

SHINGLE_WORDS = 5
#: Texts of a family that one task compares with as many others; larger families are compared block by block.
BLOCK_TEXTS = 400


def shingle_sets(texts: pa.Array, hasher: WordHasher, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text; fewer words than ``size`` make one shingle."""
    hashes, first = hasher(texts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64))
    n = max(0, len(hashes) - size + 1)
    whole = np.zeros(n, np.uint64)
    for k in range(size):
        whole += hashes[k : k + n] * factors[k]
    whole = mix(whole)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(whole[start : end - size + 1]))
        elif end > start:
            short = (hashes[start:end] * factors[: end - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(end - start)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A number that texts share when their sets are equal, and otherwise only by a chance of 2**-64."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


class Signer:
    """Index keys of shingle sets."""

    def __init__(self, chunks: int, width: int):
        self.chunks, self.width = chunks, width
        count = np.uint64(chunks * width)
        self.factors = mix(np.arange(1000, 1000 + count, dtype=np.uint64)) | np.uint64(1)
        self.masks = np.array([[k for k in range(width) if k != out] for out in range(width)])
        self.places = mix(np.arange(1, width, dtype=np.uint64)) | np.uint64(1)
        self.tags = mix(np.arange(count, dtype=np.uint64)).reshape(chunks, width)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), ~np.uint64(0))
        for at in range(0, len(shingles), 4096):
            np.minimum(least, (self.factors[:, None] * shingles[None, at : at + 4096]).min(axis=1), out=least)
        return mix(least) >> np.uint64(48)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key for each chunk and each place in it that may differ."""
        values = self.signature(shingles).reshape(self.chunks, self.width)[:, self.masks]
        return mix((values * self.places).sum(axis=2, dtype=np.uint64) + self.tags).ravel()


def _fingerprints(docs: DataFrame, chunks: int, width: int) -> DataFrame:
    """``doc_id, n_shingles, text_key, keys`` of every document; no key without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, signer = WordHasher(), Signer(chunks, width)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = shingle_sets(part.column("text"), hasher)
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([signer.keys(s).astype(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_shingles", "text_key", "keys"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, text_key long, keys array<long>")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets have 100 * intersection >= percent * union.

    Elements of one set only cannot be shared; for the others, products of
    0/1 matrices count the intersections, some thousand elements at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[element] > 1
    owner, element = owner[keep], shared[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        low, high = np.searchsorted(element, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[low:high], element[low:high] - start] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _forest(links: np.ndarray) -> np.ndarray:
    """Smallest index that each index reaches over ``links``."""
    label = np.arange(len(links))
    while True:
        new = np.where(links, label[None, :], len(links)).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _confirmed_links(texts: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` between text keys that connect exactly the texts of a task that linked texts connect."""

    def decide(group: list[tuple[int, str]], hasher: WordHasher) -> list[tuple[int, int]]:
        by_key: dict[int, np.ndarray] = {}
        for at in range(0, len(group), 100):
            part = group[at : at + 100]
            sets = shingle_sets(pa.array([t for _, t in part], pa.large_string()), hasher)
            # A repeated id may have brought another text than the one looked for.
            by_key.update({k: s for (k, _), s in zip(part, sets, strict=True) if len(s) and set_key(s) == k})
        keys = sorted(by_key)
        if len(keys) < 2:
            return []
        return [(keys[i], keys[r]) for i, r in enumerate(_forest(linked([by_key[k] for k in keys], percent))) if i != r]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        task, group = None, []

        def out() -> pa.RecordBatch:
            edges = decide(group, hasher)
            return pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            tasks = zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j")), strict=True)
            for own, key, text in zip(tasks, batch.column("text_key").to_pylist(), batch.column("text"), strict=True):
                if own != task:
                    yield out()
                    task, group = own, []
                group.append((key, text.as_py()))
        yield out()

    sorted_texts = texts.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
    return sorted_texts.select("family", "i", "j", "text_key", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, chunks: int = 8, width: int = 5) -> DataFrame:
    """The group of near-duplicates of every document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of five-word shingles (A-Z
    lower-cased; a shorter text is one shingle) have an intersection of at
    least ``percent`` percent of their union.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, ``kept`` marks the document that has it.

    All pairs whose signatures differ in fewer than ``2 * chunks`` of
    ``chunks * width`` values are compared.  With the defaults, a pair at 80
    percent is missed about once in 40,000 times and closer pairs more rarely.

    Texts without words (null, empty, white space) are linked with nothing.
    One row per input row: repeated rows share a component and are all marked
    if one is.  A row without an id joins the component of equal texts and is
    kept only when no row with an id is there.  Other columns are ignored; an
    empty table gives an empty result.
    """
    prints = store(_fingerprints(docs, chunks, width), "fingerprints")
    by_text = prints.where("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("first_doc"))
    by_text = store(by_text, "texts")

    entries = prints.where("text_key is not null").select("text_key", "keys").dropDuplicates(["text_key"])
    entries = entries.select("text_key", F.explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first != last")
    meetings = entries.join(buckets, "key").where("text_key != first").select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    families = store(connected_components(meetings), "families")

    blocks = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks"))
    members = (
        families.join(blocks, "root")
        .select(F.col("node").alias("text_key"), F.col("root").alias("family"), "blocks")
        .withColumn("own", own)
        .join(by_text, "text_key")
    )
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("first_doc"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    texts = texts.select("family", "text_key", "text", "own", other.alias("other"))
    pairs = texts.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "text_key", "text")
    groups = connected_components(store(_confirmed_links(pairs, percent), "confirmed_links"))

    # The smallest document of each component, for the texts in it.
    named = by_text.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    named = named.select("text_key", "first_doc", F.coalesce("root", "text_key").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = named.join(smallest, "root").select(F.col("text_key").alias("own_key"), "component_id")
    result = prints.join(named, F.col("text_key") == F.col("own_key"), "left")
    component = F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
