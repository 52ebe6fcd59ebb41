"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from funnelforge.llm.spelling_variants import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, node string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, min_length, min_count, ratio):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize(("letters", "min_length", "ratio"), [("ab", 7, 10), ("abÉé", 3, 2), ("ab", 1, 3)])
def test_variants_match_all_pairs(spark, letters, min_length, ratio):
    """Few letters, so that words have many near words and share long prefixes."""
    rng = random.Random(min_length)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 11))) for _ in range(400)]
    words += ["a" * k for k in range(1, 40)] + ["x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "ÀÿÖö×÷ß", "Àÿöö×÷ß"]
    texts = [" ".join([w.upper() if w.isascii() and rng.random() < 0.2 else w for w in rng.choices(words, k=80)]) for _ in range(60)]
    texts += [" ".join(words), "-".join(words) + "1", *[f"{w} " * 4 ** (i % 7) for i, w in enumerate(words[:40])], None, "", "12 ŝŝŝŝŝŝŝŝŝ \U0001f600"]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = spelling_variants(docs, min_length, 2, ratio).collect()
    rows = {tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in got}
    assert len(rows) == len(got)
    assert rows == expected(texts, min_length, 2, ratio)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_variants(spark.createDataFrame([(1, None, None, None, None), (None, "one two", None, None, None)], SCHEMA)).collect() == []
