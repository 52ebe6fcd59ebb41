"""The corpus pipeline stage by stage, on a small table made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, kept string, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    say = lambda words, n: " ".join(rng.choices(words.split(), k=n))
    english, german = "the of and house tree river walk that with morning", "der die und haus baum fluss gehen das mit morgen"
    rows = [(i, say(english if i % 2 else german, 120), "en" if i % 2 else "de", f"s{i % 3}", "x", 1) for i in range(60)]
    # A wide vocabulary keeps texts apart and free of repeats.
    rows = [(i, " ".join(w + rng.choice("aeiouxyz") * rng.randint(0, 3) if w not in ("the", "der", "und") else w for w in t.split()), *r) for i, t, *r in rows]
    near = rows[4][1].split()
    near[50] = "other"
    rows += [(70, rows[4][1], None, None, None, None), (71, " ".join(near), "de", "s1", "x", 1), rows[5]]
    rows += [(80, None, "en", "s0", "x", 1), (81, "12 34", None, "s0", "x", 1), (82, "too short", "en", "s0", "x", 1), (None, rows[6][1] + " end", "de", "s0", "x", 1)]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages(spark, docs):
    stages, left = dict(corpus_pipeline.STAGES), docs
    counts = {}
    for name, stage in list(stages.items())[:-1]:
        left = corpus_pipeline.store(stage(spark, left, ""), name)
        assert left.schema.names == docs.schema.names
        counts[name] = Counter(r["doc_id"] for r in left.collect())
    assert set(range(60)) <= set(counts["language_id"]) and not {80, 81} & set(counts["language_id"])
    assert 82 in counts["language_id"] and 82 not in counts["quality_rules"] and {*range(60), 70, 71} <= set(counts["quality_rules"])
    assert counts["near_duplicates"] == Counter(range(60))
    assert set(counts["source_mix"].values()) <= {1, 2}
    packed = corpus_pipeline.pack(spark, left, "")
    assert packed.where("start = 0").count() == left.count()


def test_one_row_per_group_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    # Exact copies without an id, one id on two texts, and texts that only rows without an id have.
    rows = [(1, a), (None, a), (None, a + " end"), (2, b), (2, c), (3, c), (None, d), (None, d), (4, ""), (4, ""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect())
    assert got == Counter([(1, a), (2, b), (2, c), (None, d), (4, ""), (None, None)])


def test_rows_without_an_id_meet_their_targets(spark):
    rows = [(None, f"{i} " + "w " * (i % 30), f"s{i % 2}") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size, taken = Counter(), Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    for r in corpus_pipeline.mix(spark, df, "").collect():
        taken[r["source"]] += len(r["text"].split())
    # By weight the first source would get more than twice its size; the other takes the rest.
    assert taken["s0"] == 2 * size["s0"]
    assert taken["s1"] == pytest.approx(1.5 * sum(size.values()) - taken["s0"], rel=0.01)


def test_languages_without_stop_words_pass(spark):
    # Made-up words with Polish endings.
    text = " ".join(f"{a}{b}" for a in ("drzew", "rzek", "dom", "las", "mow", "chodz", "ran", "wod") for b in ("ami", "ach", "owi", "om", "ego", "ymi", "iej", "emu"))
    df = spark.createDataFrame([(1, text, "pl"), (2, text, "en-GB"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_good_texts(spark, df, "").collect()} == {1, 3}


def test_empty_texts_with_a_language(spark, docs):
    odd = spark.createDataFrame([(90, "", "en", "s0", "x", 1), (91, " ", "de", "s0", "x", 1)], COLUMNS)
    ids = lambda df: sorted(r["doc_id"] or 0 for r in corpus_pipeline.keep_known_languages(spark, df, "").collect())
    assert ids(docs.union(odd)) == ids(docs)


def test_empty_input(spark, docs):
    left = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        left = corpus_pipeline.store(stage(spark, left, ""), name)
        assert left.count() == 0
