"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed character n-grams.  The weights of the
model are learned on a bounded sample by follow-the-regularised-leader with
an elastic-net penalty, which keeps most of them at zero; a temperature is
then fitted on the part of the sample that training did not see, so that
scores can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.llm.words import mix

FEATURES = 1 << 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashed features, how often each occurs) of the lower-cased text; all but letters count as one kind of gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    letter = (points >= 0xAA) | ((points >= 97) & (points <= 122))
    points = np.where(letter, points, np.uint64(32))
    points = points[np.append(True, letter[1:] | letter[:-1])[: len(points)]]  # a run of gaps is one gap; an empty text has none
    total = np.zeros(FEATURES, np.int64)
    gram = np.zeros(len(points), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        gram = gram[: len(points) - order + 1] * np.uint64(0x110000) + points[order - 1 :]
        if order in ORDERS:
            total += np.bincount((mix(gram + np.uint64(order << 60)) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(total)
    return found, total[found]


def weigh(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length vector of damped frequencies times inverse document frequencies."""
    x = (1 + np.log(counts)) * idf[found]
    return x / max(np.sqrt((x**2).sum()), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        found, counts = ngram_counts(text)
        p = _softmax(weigh(found, counts, self.idf) @ self.weights[found] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    languages: int,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
    rounds: int = 4,
) -> np.ndarray:
    """Weights after ``rounds`` passes of per-coordinate follow-the-regularised-leader."""
    z, n = np.zeros((FEATURES, languages)), np.zeros((FEATURES, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(rounds):
        for found, x, language in examples:
            w = weights(found)
            error = _softmax(x @ w)
            error[language] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(n[found] + gradient**2) - np.sqrt(n[found])) / alpha
            z[found] += gradient - step * w
            n[found] += gradient**2
    return weights(slice(None))


def fit_language_model(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without a language or a letter teach nothing.

    Document frequencies cover all rows.  The regression sees at most
    ``per_language`` documents of each language, those with the lowest hash of
    their text; a fifth of them only sets the temperature.  Without any
    labelled row the model knows no language and answers ``und``.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                total[ngram_counts(text.as_py())[0]] += 1
            rows += batch.num_rows
        found = np.flatnonzero(total)
        values = [pa.array(np.append(found, -1)), pa.array(np.append(total[found], rows))]
        yield pa.RecordBatch.from_arrays(values, ["feature", "n"])

    counted = labelled.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    known = counted.toPandas()  # a row per hashed feature at most
    n_docs = int(known.loc[known["feature"] == -1, "n"].sum())
    known = known[known["feature"] >= 0]
    df = np.zeros(FEATURES)
    df[known["feature"].to_numpy(np.int64)] = known["n"]
    idf = np.log((1 + n_docs) / (1 + df)) + 1

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([x[i].astype(kind).tobytes() for x in found]) for i, kind in ((0, "<u2"), (1, "<u4"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *columns, batch.column("h")], ["lang", "found", "counts", "h"])

    usable = labelled.where(F.col("text").rlike("\\p{L}")).withColumn("h", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("h")
    picked = usable.select("lang", "h").distinct()
    picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    sample = usable.join(F.broadcast(picked), ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", "text", "h")
    rows = sorted(sample.mapInArrow(examples, "lang string, found binary, counts binary, h long").collect(), key=lambda r: r["h"])

    languages = tuple(sorted({r["lang"] for r in rows}))
    data = []
    for r in rows:
        found, counts = np.frombuffer(r["found"], "<u2").astype(np.int64), np.frombuffer(r["counts"], "<u4")
        data.append((found, weigh(found, counts, idf), languages.index(r["lang"])))
    held = data[::5] if len(data) >= 5 * len(languages) else data
    weights = follow_the_leader([x for i, x in enumerate(data) if i % 5] if held is not data else data, len(languages))
    return LanguageModel(languages, idf, weights, _temperature(held, weights))


def _temperature(held: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The temperature under which the held-out labels are likeliest."""
    if not held:
        return 1.0
    scores, labels = np.array([x @ weights[found] for found, x, _ in held]), np.array([y for _, _, y in held])
    rows = np.arange(len(labels))
    grid = np.geomspace(0.1, 10, 81)
    return float(min(grid, key=lambda t: -np.log(_softmax(scores / t)[rows, labels] + 1e-12).mean()))


def predictor(model: LanguageModel):
    """Column function from text to a struct of ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    ``und`` with score 0 for null texts and texts without a letter.  Rows are
    judged one by one, so repeated rows agree; an empty table stays empty;
    columns already called ``lang_pred`` or ``score`` are replaced.
    """
    judged = docs.withColumn("__language", predictor(model)(F.col("text")))
    return judged.withColumns({"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}).drop("__language")
