"""Operators on documents against plain Python versions, on small tables that include odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelforge.llm.language_id import fit_language_model, identify_languages
from funnelforge.llm.language_model import EliasFano, PairTrie, dequantise, score_texts
from funnelforge.llm.near_duplicates import near_duplicates
from funnelforge.llm.packing import WordEncoder, fill, pack_documents, plan_windows
from funnelforge.llm.quality_rules import Rule, apply_rules
from funnelforge.llm.source_mix import mix_sources
from funnelforge.llm.token_counts import LongestMatch, count_tokens, load_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept boolean, block string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def make_docs(seed=1):
    """Invented texts: edited and exact copies, odd white space, empty, null, repeated and very long ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéXß", k=rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: rng.choices(vocabulary, k=n)
    texts = [" ".join(say(rng.randint(1, 160))) for _ in range(60)]
    for n in (40, 120, 200):
        base = say(n)
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "one", "ONE", "a b c d", "a  b\nc\td", "a b c d e", "% % % %", "x" * 5000, " ".join(say(30_000))]
    texts += [" a b " * 9, "same line\n" * 40, "\x0b\x0ca\x1cb"]
    rows = [(i, t, None, rng.choice(["s1", "s2", "é", None]), 1, None, None, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[70]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(make_docs(), SCHEMA).repartition(5).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, percent):
    sets = {}
    for row in docs.collect():
        w = words_of(lower(row["text"] or ""))
        sets[row["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = near_duplicates(docs, percent=percent).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()
    }


def test_quality_counts(docs):
    got = by_id(apply_rules(docs))
    for row in docs.collect():
        text, q = row["text"] or "", got[row["doc_id"]]["quality"]
        w = words_of(text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"], q["n_dup_lines"], q["n_symbols"]) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text),
        )
        assert q["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (q["base_failed"] and q["kept"])


def test_quality_rule_bounds(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog " * 2), (2, "%% ## && the")], "doc_id long, text string")
    rules = (Rule("symbols", "n_symbols", "n_words", most=1.0), Rule("empty", "n_words", "n_repeat_words", most=0.0))
    got = by_id(apply_rules(docs, rules, min_words=1, max_repeat_percent=100))
    assert got[1]["quality"]["failed_rules"] == ["empty"] and got[2]["quality"]["failed_rules"] == ["symbols"]


def greedy_pieces(word, pieces):
    n = i = 0
    while i < len(word):
        end = next((j for j in range(len(word), i, -1) if word[i:j] in pieces), None)
        n += 1 if end else len(word[i].encode())
        i = end or i + 1
    return n


def test_longest_match_automaton():
    rng = random.Random(3)
    for _ in range(200):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        automaton = LongestMatch(pieces)
        for _ in range(30):
            word = "".join(rng.choices("abcé", k=rng.randint(0, 12)))
            assert automaton.count(word) == greedy_pieces(word, pieces), (word, pieces)


def test_token_counts(docs):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got, known = by_id(count_tokens(docs, pieces)), set(pieces)
    for row in docs.where("length(text) < 3000 or text is null").collect():
        w = words_of(row["text"])
        assert got[row["doc_id"]]["n_words"] == len(w)
        assert got[row["doc_id"]]["n_tokens"] == sum(greedy_pieces("▁" + x, known) for x in w)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in docs.dropDuplicates(["doc_id"]).collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        own = {(r["start"], r["length"], r["ids_crc32"]) for r in pieces[row["doc_id"]]}
        assert own == {(s, len(ids[s : s + 2048]), zlib.crc32(np.array(ids[s : s + 2048], "<u4").tobytes())) for s in range(0, len(ids), 2048)}
        assert {r["doc_tokens"] for r in pieces[row["doc_id"]]} == {len(ids)}
    assert len(rows) == docs.count() + sum(len(v) - 1 for k, v in pieces.items() if k not in (3, 70))
    fullness = []
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
        fullness.append(end)
    assert sum(x < 2048 for x in fullness) <= 1


def test_long_words_are_not_remembered():
    """Paragraphs without spaces, as in Chinese, would fill the memory of a worker."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        encode = WordEncoder(f.read())
    paragraphs = [chr(0x4E00 + i) * 400 + " short" for i in range(50)]
    first = encode(paragraphs)
    assert max(map(len, encode.known)) <= 64 and encode(paragraphs) == first


def test_window_fill_is_the_best_subset():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(1, 6))}
        room = rng.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= room}
        chosen = fill(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(sums)
    slots = plan_windows({5: 7, 3: 4, 10: 1}, 10)
    assert sum(s.per for s in slots if s.length == 10) == 1


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    again = {(r["doc_id"], r["taken"]) for r in mix_sources(docs.repartition(3)).collect()}
    assert {(r["doc_id"], r["taken"]) for r in rows} == again and len(rows) == docs.count()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = dict(zip(["s1", "s2", "é", None], [5, 2, 1, 5], strict=True))
    want, left, total = {}, dict(weights), 1.5 * sum(size.values())
    while left:  # give by weight, fix those that are full, share again
        level = (total - sum(want.values())) / sum(left.values())
        full = [s for s in left if level * left[s] > 2 * size[s]]
        want |= {s: 2.0 * size[s] for s in full} if full else {s: level * w for s, w in left.items()}
        left = {s: w for s, w in left.items() if s not in want}
    for s in size:
        assert math.isclose(target[s], want[s], rel_tol=1e-9)
        assert abs(taken[s] - want[s]) <= 0.02 * size[s] or size[s] > 25_000


def test_mix_fills_gaps_until_nothing_fits(spark):
    """Sizes that fit only after many larger ones have been passed over."""
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 2, 3, 50, 70, 90]), rng.choice(["a", "b", None])) for i in range(300)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.7).collect()
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        gap = own[0]["target"] - sum(r["taken"] for r in own)
        assert gap >= 0 and all(r["size"] > gap for r in own if not r["copies"])


def test_language_model_against_exact_counts(docs):
    rows = docs.withColumn("training", docs["doc_id"] % 5 != 0).collect()
    texts = [([*words_of(lower(r["text"] or "")), None], r["training"]) for r in rows]
    single, pairs = Counter(), Counter()
    for tokens, training in texts:
        if training:
            single.update(tokens)
            pairs.update(zip([None, *tokens], tokens, strict=False))
    n, v = sum(single.values()), len(single)
    got = defaultdict(list)
    for r in score_texts(docs.withColumn("training", docs["doc_id"] % 5 != 0)).collect():
        got[r["doc_id"]].append(r)
    for row, (tokens, _) in zip(rows, texts, strict=True):
        r = got[row["doc_id"]].pop()
        p = [(single[t] + 1) / (n + v + 1) for t in tokens]
        rough = lambda c: float(2 ** (math.floor(8 * math.log2(c) + 1e-9) / 8)) if c else 0.0
        chained = [(rough(pairs[c, t]) + 8 * q) / (single[c] + 8) for c, t, q in zip([None, *tokens], tokens, p, strict=False)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(single[t] > 0 for t in tokens), n)
        assert math.isclose(r["base_score"], sum(map(math.log10, p)), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(map(math.log10, chained)), rel_tol=1e-6)


def test_elias_fano_levels():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 10), (1, 1), (500, 600), (500, 1 << 40)):
        values = np.sort(rng.integers(0, universe, n)).astype(np.uint64)
        coded = EliasFano(values, universe)
        assert (coded[np.arange(n)] == values).all()
        asked = rng.integers(0, universe, 300).astype(np.uint64)
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()
    pairs = np.unique(rng.integers(0, 1 << 48, 2000).astype(np.uint64) & np.uint64(0xFF0000FFFFFF))
    trie = PairTrie(pairs, np.arange(1, len(pairs) + 1))
    found = dequantise(trie(pairs))
    assert (found <= np.arange(1, len(pairs) + 1) + 1e-6).all() and (found > np.arange(1, len(pairs) + 1) / 1.1).all()
    assert not trie(pairs + np.uint64(1))[~np.isin(pairs + np.uint64(1), pairs)].any()


def test_language_identification_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_language_model(docs.where("doc_id % 3 != 0"), per_language=100)
    judged = identify_languages(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in judged]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in judged)
    odd = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "12 % 4", 7), (4, "der die und", 7)], "doc_id long, text string, score int")
    got = by_id(identify_languages(odd, model))
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and got[4]["lang_pred"] == "de"


def test_language_is_learned_beside_empty_texts(spark):
    rows = [(1, "the tree and the river", "en"), (2, "der Baum und der Fluss", "de"), (3, "", "en"), (4, "7", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(identify_languages(docs, fit_language_model(docs)))
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA + ", training boolean")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = fit_language_model(none)
    for df in (near_duplicates(none), apply_rules(none), count_tokens(none, ["a"]), pack_documents(none, path), mix_sources(none), score_texts(none), identify_languages(none, model)):
        assert df.collect() == []


def test_null_ids(spark):
    rows = [(None, "a b c d e f g", "s"), (None, None, None), (5, "a b c d e f g", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in got) == [("5", "5", True), ("None", "5", False), ("None", "None", True)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    trained = docs.selectExpr("*", "true as training")
    for df in (apply_rules(docs), count_tokens(docs, ["a"]), pack_documents(docs, path), mix_sources(docs), score_texts(trained)):
        assert len(df.collect()) == 3
