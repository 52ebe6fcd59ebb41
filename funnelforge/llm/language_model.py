"""Scoring texts with a word-pair language model learned from the corpus.

The model is a trie in Elias-Fano form: contexts, monotone pointers to their
followers, and the followers with quantised probabilities.  It grows with the
corpus, so it is never gathered in one place.  Documents are dealt into
blocks; each block sends the distinct words and word pairs it has, with their
counts in training texts, to shards.  A shard adds the counts up, builds its
part of the trie, and answers every block for exactly the entries that the
block has sent.  Words and pairs are dealt to shards by hash, so a frequent
word is one entry per block and its followers are spread over all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.tables import store
from funnelforge.llm.words import WordHasher, mix

BLOCK_BYTES = 12_000_000
END = np.uint64(0x9AE16A3B2F90404F)
#: Bits of the fingerprints of a pair's context and follower inside a shard.
PRINT_BITS = 24
#: Steps of quantised probabilities per doubling.
STEPS = 8
#: Weight of the single-word model, in occurrences of the context.
PRIOR = 8.0


class EliasFano:
    """A sorted sequence of integers: low bits as they are, high bits as a unary bit string."""

    def __init__(self, values: np.ndarray, universe: int):
        self.shift = max(0, (universe // max(1, len(values))).bit_length() - 1)
        self.low = (values & np.uint64((1 << self.shift) - 1)).astype(np.uint32 if self.shift <= 32 else np.uint64)
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        bits = np.zeros(len(values) + (universe >> self.shift) + 2, bool)
        bits[high + np.arange(len(values))] = True
        self.high = np.packbits(bits)
        self.buckets = (universe >> self.shift) + 1
        # Zeros close the buckets; those before a bucket's end tell how many values lie below it.
        closed = np.flatnonzero(~bits)[: self.buckets]
        self.ends = (closed - np.arange(len(closed))).astype(np.uint32 if len(values) < 2**32 else np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at positions ``at``."""
        bucket = np.searchsorted(self.ends, at, side="right").astype(np.uint64)
        return (bucket << np.uint64(self.shift)) | self.low[at].astype(np.uint64)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """Position of the first value that is at least ``x``."""
        bucket = (x >> np.uint64(self.shift)).astype(np.int64)
        low = (x & np.uint64((1 << self.shift) - 1)).astype(self.low.dtype)
        at = np.where(bucket > 0, self.ends[np.maximum(bucket - 1, 0)], 0).astype(np.int64)
        end = self.ends[bucket].astype(np.int64)
        while (open_ := at < end).any():
            middle = (at + end) // 2
            smaller = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            at, end = np.where(smaller, middle + 1, at), np.where(open_ & ~smaller, middle, end)
        return at


def quantise(counts: np.ndarray) -> np.ndarray:
    """Codes of counts on a logarithmic scale, rounded down so that no context's probabilities exceed one; 0 for none."""
    return np.where(counts > 0, 1 + np.floor(STEPS * np.log2(np.maximum(counts, 1)) + 1e-9), 0).astype(np.uint8)


def dequantise(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp2((codes.astype(np.float64) - 1) / STEPS), 0.0)


class PairTrie:
    """Followers of each context with quantised counts, which over all tokens are joint probabilities."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        bits = np.uint64(PRINT_BITS)
        contexts, first = np.unique(pairs >> bits, return_index=True)
        self.contexts = EliasFano(contexts, 1 << PRINT_BITS)
        self.pointers = EliasFano(np.append(first, len(pairs)).astype(np.uint64), len(pairs) + 1)
        # Followers count on from context to context, which keeps the whole level sorted.
        rank = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(first, len(pairs))))
        self.followers = EliasFano((rank << bits) | (pairs & np.uint64((1 << PRINT_BITS) - 1)), (len(contexts) + 1) << PRINT_BITS)
        self.codes, self.size = quantise(counts), len(pairs)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Codes of ``pairs``, 0 for those the trie does not have."""
        if not self.size:
            return np.zeros(len(pairs), np.uint8)
        bits = np.uint64(PRINT_BITS)
        context = pairs >> bits
        rank = self.contexts.successor(context)
        known = rank < len(self.contexts.low)
        rank = np.where(known, rank, 0)
        known &= self.contexts[rank] == context
        wanted = (rank.astype(np.uint64) << bits) | (pairs & np.uint64((1 << PRINT_BITS) - 1))
        at = self.followers.successor(wanted)
        known &= at < self.pointers[rank + 1].astype(np.int64)
        at = np.where(known, at, 0)
        return np.where(known & (self.followers[at] == wanted), self.codes[at], 0).astype(np.uint8)


class Block:
    """Distinct words and word pairs of a block of texts, in an order that depends on nothing else."""

    def __init__(self, table: pa.Table, shards: int):
        hashes, first = WordHasher()(table.column("text").combine_chunks())
        self.first = first + np.arange(len(first))  # every text has an end token more
        tokens = np.insert(hashes, first[1:], END)
        training = table.column("training").to_numpy().astype(bool)
        learned = np.repeat(training, np.diff(self.first))
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.word_counts = np.bincount(self.word[learned], minlength=len(self.words))
        # The end of one text is the context of the first word of a text: both are as many.
        self.context = np.empty_like(self.word)
        self.context[1:] = self.word[:-1]
        self.context[self.first[:-1]] = np.searchsorted(self.words, END)
        n = np.int64(len(self.words))
        found, self.pair = np.unique(self.context * n + self.word, return_inverse=True)
        self.pair_counts = np.bincount(self.pair[learned], minlength=len(found))
        context, follower = self.words[found // n], self.words[found % n]
        top = np.uint64(64 - PRINT_BITS)
        self.pairs = ((context >> top) << np.uint64(PRINT_BITS)) | (follower >> top)
        # Sorted by shard once, so that the work does not grow with the number of shards.
        word_shard = (self.words % np.uint64(shards)).astype(np.int64)
        pair_shard = (mix(context + mix(follower)) % np.uint64(shards)).astype(np.int64)
        self.by_shard = np.argsort(word_shard, kind="stable"), np.lexsort((self.pairs, pair_shard))
        self.bounds = [np.searchsorted(x[order], np.arange(shards + 1)) for x, order in zip((word_shard, pair_shard), self.by_shard, strict=True)]

    def of_shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the shard's words, in order, and of its pairs, in the order of their keys."""
        words, pairs = (order[b[shard] : b[shard + 1]] for order, b in zip(self.by_shard, self.bounds, strict=True))
        return words, pairs


def _six_bytes(pairs: np.ndarray) -> bytes:
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : PRINT_BITS // 4].tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, PRINT_BITS // 4)
    return np.pad(raw, ((0, 0), (0, 8 - raw.shape[1]))).view("<u8").ravel()


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts, those never counted left out."""
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(index, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
    return distinct[total > 0], total[total > 0]


def score_texts(docs: DataFrame, training: str = "training") -> DataFrame:
    """Log10 probability of every text: ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words of the text, A-Z lower-cased, and one end.  The
    model learns from the rows whose boolean column ``training`` is true.
    ``base_score`` is that of single words with one added to every count and
    one more word for all unseen ones; ``score`` lets each word depend on the
    one before, in proportion to how often that one was seen.

    Null and empty texts are their end token alone.  Repeated rows count and
    are scored row by row; a null ``training`` is false; other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col(training), F.lit(False)).alias("training"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    shards = 1 + blocks // 2
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        block, own = Block(table, shards), table.column("block")[0].as_py()
        rows = []
        for shard in range(shards):
            words, pairs = block.of_shard(shard)
            counts = [x.astype("<u4").tobytes() for x in (block.word_counts[words], block.pair_counts[pairs])]
            rows.append((own, shard, block.words[words].tobytes(), counts[0], _six_bytes(block.pairs[pairs]), counts[1]))
        return pa.table(dict(zip(("block", "shard", "words", "word_counts", "pairs", "pair_counts"), zip(*rows, strict=True), strict=True)))

    def answer(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("words")]
        pairs = [_from_six_bytes(x.as_py()) for x in table.column("pairs")]
        counts = [[np.frombuffer(x.as_py(), "<u4") for x in table.column(c)] for c in ("word_counts", "pair_counts")]
        known, known_counts = _totals(words, counts[0])
        trie = PairTrie(*_totals(pairs, counts[1]))
        replies = []
        for own_words, own_pairs in zip(words, pairs, strict=True):
            at = np.searchsorted(known, own_words)
            at = np.where(at < len(known), at, 0)
            found = known_counts[at] * (known[at] == own_words) if len(known) else np.zeros(len(own_words), np.int64)
            replies.append((found.astype("<i8").tobytes(), trie(own_pairs).tobytes()))
        first = np.arange(len(replies)) == 0  # the shard's totals stand on one row
        return pa.table(
            {
                "block": table.column("block"), "shard": table.column("shard"),
                "word_counts": pa.array([w for w, _ in replies], pa.binary()), "pair_codes": pa.array([p for _, p in replies], pa.binary()),
                "types": first * len(known), "tokens": first * int(known_counts.sum()),
            }
        )

    message = "block long, shard long, words binary, word_counts binary, pairs binary, pair_counts binary"
    reply = "block long, shard long, word_counts binary, pair_codes binary, types long, tokens long"
    replies = store(texts.groupBy("block").applyInArrow(ask, message).groupBy("shard").applyInArrow(answer, reply), "model_answers")
    types, tokens = (x or 0 for x in replies.agg(F.sum("types"), F.sum("tokens")).first())

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, shards)
        counts, codes = np.zeros(len(block.words), np.int64), np.zeros(len(block.pairs), np.uint8)
        for shard, w, p in zip(*(answers.column(c).to_pylist() for c in ("shard", "word_counts", "pair_codes")), strict=True):
            words, pairs = block.of_shard(shard)
            counts[words] = np.frombuffer(w, "<i8")
            codes[pairs] = np.frombuffer(p, np.uint8)
        single = (counts + 1) / (tokens + types + 1)
        # Rounding may not leave a pair more frequent than its context.
        seen = np.minimum(dequantise(codes)[block.pair], counts[block.context])
        chained = (seen + PRIOR * single[block.word]) / (counts[block.context] + PRIOR)
        starts = block.first[:-1]
        total = lambda x: np.add.reduceat(x, starts)
        return pa.table(
            {
                "doc_id": table.column("doc_id"), "training": table.column("training"), "n_tokens": np.diff(block.first),
                "n_known": total((counts > 0)[block.word].astype(np.int64)), "train_tokens": np.full(len(starts), tokens, np.int64),
                "base_score": total(np.log10(single)[block.word]), "score": total(np.log10(chained)),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, result)
