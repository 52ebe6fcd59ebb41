"""Quality of texts, learned from preferences between pairs of labelled texts.

By the Bradley-Terry model, a text is preferred to another with a probability
that depends on the difference of their scores only.  A score is a weighted sum
of features of the text, and its weights are fitted by logistic loss on the
feature differences of pairs of a good and a bad text.  A quantile of the
scores then splits good from bad texts.  All labelled texts are dealt out to
blocks, every block fits a model, and the mean of their log-odds is the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.words import WordHasher

#: Kinds of bytes: small letters, capitals, digits, white space, line ends, other control characters, beyond ASCII, and every ASCII mark.
_KIND = np.full(256, 6)
_KIND[:32] = 5
_KIND[[9, 11, 12, 13, 32]] = 3
_KIND[10] = 4
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_MARKS] = 7 + np.arange(len(_MARKS))
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2
KINDS = 7 + len(_MARKS)
#: Shares of pairs of neighbouring kinds, and what :func:`_word_features` adds.
FEATURES = KINDS * KINDS + 4
_CHUNK = 200


def features(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of damped shares for each text; all zero for a text without words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    kind = _KIND[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    length = np.diff(offsets)
    pairs = np.zeros((len(texts), KINDS * KINDS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0], strict=True)):
        pairs[i] = np.bincount(kind[start : end - 1] * KINDS + kind[start + 1 : end], minlength=KINDS * KINDS)
    pairs /= np.maximum(length - 1, 1)[:, None]
    found = np.hstack([np.log1p(200 * pairs), _word_features(*hasher(texts))])
    return found.astype(np.float32)


def _word_features(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of repeated words, of words equal to the one before, and of words of repeated pairs, and the number of words."""
    out = np.zeros((len(first) - 1, 4), np.float32)
    for i, (start, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
        own = hashes[start:end]
        n = len(own)
        if n:
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[i] = (
                np.log1p(10 * (1 - len(np.unique(own)) / n)), np.log1p(50 * (own[1:] == own[:-1]).sum() / n),
                np.log1p(50 * (len(pairs) - len(np.unique(pairs))) / n), np.log1p(n) / 5,
            )
    return out


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the standardised features; a score of ``threshold`` has the probability one half."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        raw = ((x - self.centre) * self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip((raw - self.threshold) / self.spread, -30, 30)))


def fit_preferences(x: np.ndarray, good: np.ndarray, good_share: float, steps: int = 400, penalty: float = 1e-3) -> QualityModel:
    """Fit the model to texts with features ``x``, of which ``good`` ones are preferred to the others.

    Every step pairs all texts anew.  Weights come from four fifths of them.
    The rest, which the weights have not seen, sets the threshold: the quantile
    of their scores that leaves ``good_share`` above it.
    """
    rng = np.random.default_rng(1)
    centre, deviation = x.mean(axis=0), x.std(axis=0)
    scale = np.where(deviation > 1e-6, 1 / np.maximum(deviation, 0.05), 0)
    x = (x - centre) * scale
    held = np.arange(len(x)) % 5 == 0
    if min(good.sum(), (~good).sum()) < 20 or good[held].all() or not good[held].any():
        held[:] = True
    learn = ~held if not held.all() else held
    better, worse = np.flatnonzero(good & learn), np.flatnonzero(~good & learn)
    n = max(len(better), len(worse))
    weights, speed, size = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        difference = x[np.resize(rng.permutation(better), n)] - x[np.resize(rng.permutation(worse), n)]
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = penalty * weights - difference.T @ doubt / n
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.02 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    scores, kind = x[held] @ weights, good[held]
    weight = np.where(kind, good_share / kind.sum(), (1 - good_share) / (~kind).sum())
    order = np.argsort(scores)
    below = np.cumsum(weight[order])
    at = min(int(np.searchsorted(below, 1 - good_share)), len(order) - 2)
    threshold = float(scores[order[at : at + 2]].mean())
    spreads = np.geomspace(0.05, 20, 40)
    loss = [(weight * np.logaddexp(0, -np.where(kind, 1, -1) * (scores - threshold) / s)).sum() for s in spreads]
    return QualityModel(centre, scale, weights, threshold, float(spreads[np.argmin(loss)]))


def mean_model(blocks: DataFrame) -> QualityModel:
    """The model whose log-odds are the mean of those of all ``blocks``; one half for every text if there are none.

    A row of ``blocks`` has the log-odds of one model as an array: a factor
    for each feature, then a constant.  Sums run over sorted numbers, so that
    reruns agree to the last digit.
    """
    factors = blocks.select(F.posexplode("log_odds").alias("at", "factor")).groupBy("at").agg(F.array_sort(F.collect_list("factor")).alias("all"))
    mean = factors.select("at", (F.aggregate("all", F.lit(0.0), lambda x, y: x + y) / F.size("all")).alias("mean"))
    found = np.zeros(FEATURES + 1)
    for r in mean.collect():  # a row per feature
        found[r["at"]] = r["mean"]
    return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), found[:-1], -float(found[-1]), 1.0)


def deal_out(texts: DataFrame, counts: dict[bool, int], block_size: int, least: int) -> DataFrame:
    """``texts`` with a column ``block``: a checksum of ``id`` spreads them over blocks of about ``block_size``.

    ``counts`` has the number of texts by ``good``.  If one kind is so rare that
    blocks would have fewer than ``least`` of it, its texts go to several blocks
    each, so that all texts of the other kind find partners.
    """
    n_blocks = max(1, -(-sum(counts.values()) // block_size))
    copies = {good: min(n_blocks, -(-least * n_blocks // n)) for good, n in counts.items()}
    last = F.when(F.col("good"), copies.get(True, 1)).otherwise(copies.get(False, 1)) - 1
    first = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    return texts.withColumn("block", F.explode(F.sequence(first, first + last))).withColumn("block", F.col("block") % n_blocks)


def fit_quality_model(docs: DataFrame, labels: DataFrame, block_size: int = 4000, least: int = 200) -> QualityModel:
    """Learn from every ``text`` of ``docs`` whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Texts are learned from in blocks; see :func:`deal_out`.  Null labels, null
    ids and labels of unknown documents teach nothing.  Unless there are labels
    of both kinds, every text gets the score one half.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    good_share = counts.get(True, 0) / max(1, sum(counts.values()))

    def fit(block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("good", "ascending"), ("text", "ascending")])
        good, texts, hasher = block.column("good").to_numpy(), block.column("text").combine_chunks(), WordHasher()
        log_odds = []
        if good.any() and not good.all():
            x = np.concatenate([features(texts.slice(at, _CHUNK), hasher) for at in range(0, len(texts), _CHUNK)])
            model = fit_preferences(x.astype(np.float64), good, good_share)
            factors = model.scale * model.weights / model.spread
            log_odds = [np.append(factors, -model.centre @ factors - model.threshold / model.spread)]
        return pa.table({"log_odds": pa.array(log_odds, pa.list_(pa.float64()))})

    # Labels grow with the texts, so both are exchanged; hashing the labels spares a sort of the texts.
    texts = docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id").select(F.col("doc_id").cast("string").alias("id"), "good", "text")
    return mean_model(deal_out(texts, counts, block_size, least).groupBy("block").applyInArrow(fit, "log_odds array<double>"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that each text is good, from 0 to 1; null and empty texts are scored as texts without words."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for batch in batches:
            texts = pa.array(batch, pa.large_string())
            parts = [model(features(texts.slice(at, _CHUNK), hasher)) for at in range(0, len(texts), _CHUNK)]
            yield pd.Series(np.concatenate([np.empty(0), *parts]))

    return F.pandas_udf(run, "double")(text)
