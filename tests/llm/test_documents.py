"""Operators on document texts against brute-force versions, with made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quillstat.llm import (
    bpe, jobs, language, mixing, pretokens, quality, substring_dedup, token_files, weighted_minhash)
from quillstat.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, shared passages, odd spaces, nulls and repeated rows."""
    draw = random.Random(4)
    names = [f"w{i}" for i in range(400)]

    def words(n):
        return [draw.choice(names) for _ in range(n)]

    passage = words(20)
    texts = [" ".join(words(draw.randint(1, 120))) for _ in range(40)]
    texts += [" ".join(words(15) + passage + words(15)) for _ in range(5)]
    long = words(300)
    texts += [" ".join(long), "\n".join(long), " ".join(long[:200] + ["new"] + long[201:])]
    texts += [None, "", "   ", " ", "a\x1c b", "<|endoftext|> x", "\U0001f389 café's  1٣", "x" * 3000]
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[45], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_bpe_equals_the_tokenizers_library_and_round_trips(spark, docs):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    encode, decode = bpe.encode_text(spark), bpe.decode_ids(spark)
    rows = docs.withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")
    assert docs.limit(0).withColumn("ids", encode("text")).count() == 0


@pytest.mark.parametrize("compare", [False, True])
def test_encoding_and_decoding_at_once(spark, docs, compare):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    rows = docs.withColumn("t", bpe.encode_and_decode(spark, compare=compare)("text")).collect()
    for r in rows:
        assert r.t.ids == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r.t[1] == (True if compare else r["text"] or "")


def test_pieces_are_encoded_like_whole_texts():
    """Made-up texts of letters, signs and white space that stand beside each other in many ways."""
    library = Tokenizer.from_file(bpe.tokenizer_path())
    vocabulary = bpe.Bpe(open(bpe.tokenizer_path()).read())
    cache = pretokens.PieceCache(vocabulary.encode, list(vocabulary.special), max_pieces=500)
    draw = random.Random(3)
    parts = ["a", "word", "ß", "\ua7cb", " ", "  ", "\n", "\t", "'s", "'", ".", "!?", "1", "\u00a0", "\x01", "é́",
             "<|endoftext|>", "中文", "\r\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)] + [None]
    for start in range(0, len(texts), 700):
        some = texts[start:start + 700]
        ids, ends = cache.encode(pa.array(some, pa.string()))
        for text, a, b in zip(some, [0, *ends], ends, strict=False):
            assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_digests_of_documents(spark, tmp_path):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    texts = {3: "One text.\nAnd more", 1: None, 2: "", 9: "déjà  vu <|endoftext|>"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encoded = {r.doc_id: r for r in jobs.encode_documents(spark, str(tmp_path)).collect()}
    stored = {r.doc_id: r for r in jobs.store_token_ids(spark, str(tmp_path)).collect()}
    start = 0
    for doc_id in sorted(texts):
        text = texts[doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoded[doc_id].n_tokens == len(ids)
        assert encoded[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert encoded[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        data = struct.pack(f"<{len(ids) + 1}I", *ids, 0)
        assert (stored[doc_id].start, stored[doc_id].n_tokens) == (start, len(ids) + 1)
        assert stored[doc_id].ids_crc32 == zlib.crc32(data)
        start += len(ids) + 1


def test_long_and_short_words_merge_alike():
    vocabulary = bpe.Bpe(open(bpe.tokenizer_path()).read())
    for word in ("hello", "aaaaaaa", "x", "international", "caféé"):
        ids = np.frombuffer(vocabulary.merge([word.encode()])[word.encode()], "<u4").tolist()
        assert ids == vocabulary.merge_long(word.encode())


def test_token_files_hold_every_id_in_document_order(spark, docs):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    path = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, bpe.tokenizer_path())
    ordered = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    ids, starts = [], []
    for r in ordered:
        starts.append((r["doc_id"], len(ids)))
        ids += [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in got] == starts
    asked = [0, 5, len(ids) - 1, 5, len(ids) + 7]
    found = token_files.read_tokens(spark, path, spark.createDataFrame([(i,) for i in asked], "position long"))
    assert sorted(map(tuple, found.collect())) == sorted((i, ids[i]) for i in asked if i < len(ids))


def test_packed_ids_give_random_access():
    ids = np.random.default_rng(1).integers(0, 1 << 22, 3000).astype(np.uint32)
    ids[::3] %= 200
    packed = token_files.PackedIds(token_files.pack_ids(ids))
    at = np.random.default_rng(2).integers(0, len(ids), 500)
    assert (packed.take(at) == ids[at]).all() and (packed.all() == ids).all()
    assert len(token_files.PackedIds(token_files.pack_ids(np.zeros(0)))) == 0


@pytest.mark.parametrize("group_bytes", [1000, 5000, 1 << 20])
def test_repeated_passages_go_from_later_documents(docs, group_bytes):
    rows = docs.collect()
    first = {}
    for r in rows:
        w = split(r["text"])
        for i in range(len(w) - 12 if r["doc_id"] is not None else 0):
            key = tuple(w[i:i + 13])
            first[key] = min(first.get(key, r["doc_id"]), r["doc_id"])
    want, unchanged = [], []
    for r in rows:
        w = split(r["text"])
        gone = set()
        for i in range(len(w) - 12 if r["doc_id"] is not None else 0):
            if first[tuple(w[i:i + 13])] < r["doc_id"]:
                gone.update(range(i, i + 13))
        want.append((str(r["doc_id"]), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
        if not gone:
            unchanged.append((str(r["doc_id"]), r["text"] or ""))
    got = substring_dedup.remove_repeated_passages(
        docs, shard_bytes=2000, group_bytes=group_bytes, bucket_bytes=3000)
    assert set(docs.columns) < set(got.columns)
    cleaned = got.collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], " ".join(split(r["text"])))
                  for r in cleaned) == sorted(want)
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in cleaned if not r["n_removed"]) == sorted(unchanged)
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_text_around_a_removed_passage_keeps_its_lines(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(1, passage), (2, f"\ta  b\n\n{passage}\n\n  é d\n"), (3, " x\n\ty "), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeated_passages(table).collect()}
    assert texts == {1: passage, 2: "\ta  b\n\n\n\n  é d\n", 3: " x\n\ty ", 4: None}


def test_near_copies_form_one_group(docs):
    groups = {r["doc_id"]: r["component_id"] for r in weighted_minhash.near_duplicates(docs).collect()}
    assert groups[46] == groups[47] == groups[45] == 45
    assert all(i == c for i, c in groups.items() if i not in (46, 47))
    assert weighted_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_are_found_among_unlike_documents_with_one_passage(spark):
    draw = random.Random(5)
    names = [f"w{i}" for i in range(3000)]
    passage = draw.choices(names, k=60)
    rows = []
    for i in range(80):
        own = draw.choices(names, k=40)
        changed = [*own[:20], "new", *own[21:]]
        rows += [(i, " ".join(passage + own)), (100 + i, " ".join(passage + changed))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in weighted_minhash.near_duplicates(table).collect()}
    # Copies without a common band aren't candidates; that is rare, and the rest must be found.
    signed = weighted_minhash.band_keys(weighted_minhash.Shingles(pa.array([t for _, t in rows])),
                                        weighted_minhash.shingle_weights(table))
    candidates = (signed[::2] == signed[1::2]).any(axis=1)
    assert candidates.mean() > 0.95
    assert groups == {i: i % 100 if candidates[i % 100] else i for i, _ in rows}


def test_chains_of_edited_copies_stay_whole_in_a_crowd(spark):
    draw = random.Random(6)
    names = [f"w{i}" for i in range(3000)]
    passage = draw.choices(names, k=70)
    rows = []
    for i in range(60):
        version = passage + draw.choices(names, k=50)
        for step in range(4):
            rows.append((100 * step + i, " ".join(version)))
            version = [*version[:75 + 12 * step], f"new{step}", *version[76 + 12 * step:]]
            version[118 - step] = f"end{step}"
    table = spark.createDataFrame(rows, "doc_id long, text string")
    weights, texts = weighted_minhash.shingle_weights(table), pa.array([t for _, t in rows])
    signed = weighted_minhash.band_keys(weighted_minhash.Shingles(texts), weights)
    groups = {r["doc_id"]: r["component_id"] for r in weighted_minhash.near_duplicates(table).collect()}
    lost = []
    for k, (i, text) in enumerate(rows):
        similar = weighted_minhash.weighted_jaccard(pa.array([text] * len(rows)), texts, weights) >= 0.8
        candidates = (signed == signed[k]).any(axis=1)
        lost += [(i, rows[j][0]) for j in np.flatnonzero(similar & candidates) if groups[rows[j][0]] != groups[i]]
    assert lost == []
    assert all(i % 100 == c % 100 for i, c in groups.items())


def test_edited_copies_meet_at_their_original(spark):
    # Made-up text and copies, each with edits of its own; the original has the largest id.
    original = [f"word{i}" for i in range(400)]
    copies = []
    for i in range(40):
        words = list(original)
        for at in range(i % 60, 400, 80):
            words[at] = f"edit{i}x{at}"
        copies.append((i, " ".join(words)))
    others = [(1000 + i, " ".join(f"other{i}x{j}" for j in range(50))) for i in range(20)]
    rows = copies + [(500, " ".join(original))] + others
    table = spark.createDataFrame(rows, "doc_id long, text string")
    weights, texts = weighted_minhash.shingle_weights(table), pa.array([t for _, t in rows])
    assert weighted_minhash.weighted_jaccard(texts[:1], texts[20:21], weights)[0] < 0.8
    assert (weighted_minhash.weighted_jaccard(pa.array([" ".join(original)] * 40), texts[:40], weights) >= 0.8).all()

    rare = weighted_minhash.rare_shingles(texts, weights, 0.8)
    ids = [rows[i][0] for i in rare.pop("text")]
    found = spark.createDataFrame(list(zip(ids, ids, *(v.tolist() for v in rare.values()))),
                                  "node long, label long, shingle long, before double, total double")
    pairs = {tuple(r) for r in weighted_minhash.leading_pairs(found).collect()}
    assert {(i, 500) for i, _ in copies} <= pairs
    assert len(pairs) < 40 * 39 / 2
    groups = {r["doc_id"]: r["component_id"] for r in weighted_minhash.near_duplicates(table).collect()}
    assert groups == {i: 0 if i <= 500 else i for i, _ in rows}


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    total, by_source = sum(r["size"] for r in rows), {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])[0] += r["taken"]
    assert abs(sum(t for _, t, _ in by_source.values()) - total) < 1e-6
    assert all(abs(taken - target) < 1 and target <= 3 * size for taken, target, size in by_source.values())
    again = mixing.mix_sources(docs.repartition(5), block_words=16).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_with_null_or_shared_ids_stay_apart(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(40))

    rows = [(None, text("a"), "s"), (None, text("b"), "s"), (7, text("c"), "s"), (7, text("d"), "s"),
            (9, text("c"), "s"), (None, text("d"), "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    unique = corpus_pipeline.keep_one_of_similar(spark, table, "")
    assert sorted(map(repr, unique.collect())) == sorted(map(repr, table.limit(4).collect()))
    mixed = mixing.mixed_documents(unique)
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, table.limit(4).collect()))


def test_languages_are_told_apart_on_held_out_text(spark):
    # Made-up languages with different syllables.
    draw = random.Random(2)
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ber"]}
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=3)) for _ in range(40)), k)
            for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(table.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], table.schema)
    got = {r["doc_id"]: r for r in language.identify_languages(table.unionByName(odd), network).collect()}
    assert np.mean([got[i]["lang_pred"] == k for i, _, k in rows if i >= 60]) > 0.95
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and got[900]["score"] == 0
    assert language.train_network(table.limit(0)) is None


def test_bad_documents_score_low_and_sparse_sites_follow_the_corpus(spark):
    draw = random.Random(3)
    good, bad = ["calm", "river", "stone", "light"], ["$$$", "win", "!!!", "cash"]
    rows = [(i, " ".join(draw.choices(good if i % 3 else bad, k=30)), f"s{i % 5}", None, bool(i % 3))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    scored = {r["doc_id"]: r["quality"] for r in quality.score_documents(
        table.drop("good"), table.where("doc_id < 150")).collect()}
    assert all((scored[i] >= 0.5) == g for i, _, _, _, g in rows)
    counts = spark.createDataFrame([("big", 0.0, 1000), ("small", 0.0, 1), ("other", 900.0, 1000)],
                                   "site string, good double, n long")
    shares = {r["site"]: r["share"] for r in quality.shrunk_shares(counts, F.lit(0.45)).collect()}
    assert shares["big"] < 0.01 < shares["small"] < 0.45
