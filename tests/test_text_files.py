"""Raw text files read into corpora, as a downloader leaves them on disk."""

from __future__ import annotations

import os
import tempfile

from quillstat.plans import corpus
from quillstat.sources.corpus import read_text_corpus


def write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_text_files_become_sources_by_base_name(spark):
    root = tempfile.mkdtemp(prefix="quillstat-text-")
    write(os.path.join(root, "in"), "pg1.txt", "\ufeffHarbour lights\r\nAuthor: Ada\r\n".encode())
    write(os.path.join(root, "mirror"), "pg1.txt", b"harbour\n")
    write(os.path.join(root, "in"), "a b+c.txt", b"one two\n")
    lines = read_text_corpus(spark, [os.path.join(root, "in"), os.path.join(root, "mirror")])
    got = sorted((r.source, r.line) for r in lines.collect())
    assert got == [("a b+c.txt", "one two"), ("pg1.txt", "Author: Ada"),
                   ("pg1.txt", "Harbour lights"), ("pg1.txt", "harbour")]
    counts = (lines.groupBy("source").count().orderBy("source").collect())
    assert [(r.source, r["count"]) for r in counts] == [("a b+c.txt", 1), ("pg1.txt", 3)]


def test_text_corpus_feeds_word_counts(spark):
    root = tempfile.mkdtemp(prefix="quillstat-text-")
    write(root, "b.txt", b"harbour lights lights\n")
    lines = read_text_corpus(spark, root)
    got = sorted(tuple(r) for r in corpus.count_words(lines, 6).collect())
    assert got == [("b.txt", "harbour", 1), ("b.txt", "lights", 2)]
