"""Phrases, language-model scores and shared beginnings against brute-force versions.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.llm import lm_scores, phrases, word_chunks
from quillstat.llm.prefix_trie import prefix_trie

DOCS = "doc_id long, text string, lang string, part string, word string, n string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts of few words, so that many phrases repeat, and odd ones."""
    draw = random.Random(11)
    names = ["the", "New", "york", "Ünter", "den", "linden", "it's", "END", "a", "b c"]

    def text(n):
        return "".join(draw.choice(names) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " ,"])
                       for _ in range(n))

    out = [(i, text(draw.randint(1, 80)), draw.choice(["en", "de", None]), "clash", "clash", None)
           for i in range(120)]
    out += [(200 + i, t, "en", None, None, None)
            for i, t in enumerate([None, "", " \t ", "...", "x " * 5000, "lone", "A" * 4000])]
    return out + [out[0], out[0], (None, "new york", None, None, None, None)]


def phrases_by_counting(rows, k, min_count):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in found.items():
            cuts = [(10**6 * a * a // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p))]
            score, i = min(cuts)
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:i]], f[p[i:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(out)


@pytest.mark.parametrize("k", [2000, 3])
def test_phrases_equal_plain_counting(spark, rows, k):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = sorted(tuple(r) for r in phrases.top_phrases(docs, k=k).collect())
    assert found == phrases_by_counting(rows, k, 10)
    assert len(found) > 6


def test_phrases_of_no_documents(spark):
    assert phrases.top_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_small_chunks_and_ranges_change_no_phrase(spark, rows, monkeypatch):
    monkeypatch.setattr(word_chunks, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(phrases, "RANGE_COUNTERS", 64)
    docs = spark.createDataFrame(rows, DOCS).repartition(2)
    assert sorted(tuple(r) for r in phrases.top_phrases(docs).collect()) == phrases_by_counting(rows, 2000, 10)


@pytest.mark.parametrize("width", [1, 2, 9, 40, 63, 64])
def test_filters_lose_nothing(width):
    draw = np.random.default_rng(width)
    keys = np.unique(draw.integers(0, 1 << width, 3000, dtype=np.uint64))
    assert (phrases.restore(phrases.permute(keys, width), width) == keys).all()
    assert len(np.unique(phrases.permute(keys, width))) == len(keys)
    counts = draw.choice([1, 2, 254, 255, 256, 1 << 40], len(keys))
    parts = [phrases.pack_filter(keys[at], counts[at], width)
             for at in (slice(None), slice(0, len(keys), 2), slice(0, 1))]
    found, sums = phrases.merge_filters(parts)
    expected = counts.copy()
    expected[::2] += counts[::2]
    expected[0] += counts[0]
    assert (found == keys).all() and (sums == expected).all()


@pytest.mark.parametrize("bits", [3, 21, 22, 25])
def test_phrase_keys_give_back_their_words(bits):
    top = (1 << bits) - 1
    ids = np.array([top, 1, top, 0, 2, 2, 2, 2, 0, 3], dtype=np.int64)
    keys = phrases.PhraseKeys(bits, 1 << 24)
    found = Counter()
    for section, key_range, data in keys.filters(ids):
        codes, counts = phrases.unpack_filter(data)
        for *words, n in zip(*keys.words(codes, section, key_range), counts, strict=True):
            found[tuple(map(int, words))] += int(n)
    assert found == {(0, top, 1): 1, (0, 1, top): 1, (top, 1, top): 1, (0, 2, 2): 3, (2, 2, 2): 2}


def exact_scores(rows, trained, strength=50.0):
    """The same model with exact counts of pairs and triples."""
    texts = [[*lower(r[1]).encode().split(), b"END"] for r in rows]
    one, two, three = Counter(), Counter(), Counter()
    for words, own in zip(texts, trained, strict=True):
        if own:
            padded = [b"END", b"END", *words]
            one.update(words)
            two.update(zip(padded[1:], words, strict=False))
            three.update(zip(padded, padded[1:], words, strict=False))
    n, size = sum(one.values()), len(one)
    for words in texts:
        base = score = 0.0
        padded = [b"END", b"END", *words]
        for a, b, c in zip(padded, padded[1:], words, strict=False):
            p = (one[c] + 0.5) / (n + 0.5 * (size + 1))
            base += math.log10(p)
            p = (two[b, c] + strength * p) / (one[b] + strength)
            before = one[b"END"] if b == b"END" else two[a, b]
            score += math.log10((three[a, b, c] + strength * p) / (before + strength))
        yield len(words), sum(one[w] > 0 for w in words), n, base, score


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_scores_are_near_those_of_exact_counts(spark, rows, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(word_chunks, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(lm_scores, "SLICE_NGRAMS", 2000)
    trained = [r[0] is None or r[0] % 4 > 0 for r in rows]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = lm_scores.score_texts(docs, F.coalesce(F.col("doc_id") % 4 > 0, F.lit(True)),
                                  broadcast_bytes=broadcast_bytes)
    found = sorted(found.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    expected = sorted(zip(rows, exact_scores(rows, trained), strict=True),
                      key=lambda r: (r[0][0] is None, r[0][0]))
    assert len(found) == len(rows)
    for got, (row, (n_tokens, n_known, total, base, score)) in zip(found, expected, strict=True):
        assert (got.doc_id, got.n_tokens, got.n_known, got.train_tokens) == (row[0], n_tokens, n_known, total)
        assert got.base_score == pytest.approx(base, rel=1e-9)
        # Counts are rounded to levels, so the score is near the exact one, not equal.
        assert got.score == pytest.approx(score, rel=0.12, abs=0.2)


def test_scores_without_training_texts(spark, rows):
    found = lm_scores.score_texts(spark.createDataFrame(rows, DOCS), F.lit(None).cast("boolean")).collect()
    assert len(found) == len(rows)
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in found} == {(0, 0, 0.0, 0.0)}
    assert lm_scores.score_texts(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0


def test_filter_levels():
    codes = np.unique(lm_scores.mix(np.arange(1, 40_001, dtype=np.uint64)) >> np.uint64(32))
    counts = np.where(np.arange(20_000) % 10 == 0, 700, 1)
    known = lm_scores.CountFilter({0: lm_scores.build_slice(codes[:20_000], counts)}, 1)
    levels = known.levels(codes)
    assert (levels[:20_000] >= lm_scores.levels_of(counts)).all()
    assert (levels[:20_000] == lm_scores.levels_of(counts)).mean() > 0.98
    assert (levels[20_000:] > 0).mean() < 0.02
    for count in (1, 2, 3, 10, 1000, 10**9):
        assert lm_scores.LEVEL_COUNTS[lm_scores.levels_of(np.array([count]))][0] == pytest.approx(count, rel=0.26)


def trie_by_walking(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        own = len(node[-1][1].encode()) * (len(members[node]) - 1) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = own + sum(saved[c] for c in below)
        if node:
            children[node[:-1]].append(node)
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node],
         saved[node], hashlib.sha256(",".join(
             str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def test_beginnings_equal_a_walk_over_all_prefixes(spark):
    draw = random.Random(5)
    turns = [("user", "hé"), ("user", ""), ("", "user"), ("bot", "yes, " * 50), ("bot", "no")]
    given = {c: tuple(draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))) for c in range(9, 130)}
    given[7] = tuple(turns * 9)
    given[8] = given[7][:-1]
    given |= {c: (turns[3],) * 4 for c in range(1000, 1200)}
    rows = [(c, 10 * i, role or None, text or None, "clash")
            for c, t in given.items() for i, (role, text) in enumerate(t)]
    draw.shuffle(rows)
    found = prefix_trie(
        spark.createDataFrame([(c, 1) for c in given], "conv_id long, n int"),
        spark.createDataFrame(rows, "conv_id long, place int, role string, text string, depth string"))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == trie_by_walking(given)


@pytest.mark.parametrize("ids", [[], [4, 12, 3]])
def test_beginnings_without_turns(spark, ids):
    turns = spark.createDataFrame([], "conv_id long, place int, role string, text string")
    found = prefix_trie(spark.createDataFrame([(i,) for i in ids], "conv_id long"), turns).collect()
    digest = hashlib.sha256(b"3,4,12").hexdigest()
    assert [tuple(r) for r in found] == ([(3, 0, None, 3, 0, 1, 0, digest)] if ids else [])
