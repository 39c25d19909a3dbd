"""The corpus jobs on a small table folder, each against a plain version or the laws of its result."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from retentio.llm import queries as Q
from tests.conftest import folder, spark
from tests.llm.test_dedup import shingle_set


@pytest.fixture(scope="module")
def base():
    return folder("sf0.001")


@pytest.fixture(scope="module")
def docs(spark, base):
    return {r.doc_id: r.text for r in Q.read(spark, base, "documents").collect()}


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_archived_pages(spark, base):
    pages = {r.page_id: (r.html or "").encode() for r in Q.read(spark, base, "pages").collect()}
    latest = {payload: page for page, payload in sorted(pages.items())}
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in Q.archived_pages(spark, base).collect()}
    assert got == {page: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                          "response" if latest[p] == page else "revisit", None if latest[p] == page else latest[p])
                   for page, p in pages.items()}


def test_without_repeated_passages(spark, base, docs):
    places = defaultdict(int)
    texts = {i: (t or "").encode() for i, t in docs.items()}
    for t in texts.values():
        for at in range(len(t) - 199):
            places[hash(t[at:at + 200])] += 1
    for r in Q.without_repeated_passages(spark, base).collect():
        text = texts[r.doc_id]
        gone = np.zeros(len(text) + 1, np.int64)
        for at in range(len(text) - 199):
            if places[hash(text[at:at + 200])] > 1:
                gone[at] += 1
                gone[at + 200] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        left = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())


def test_judged_urls(spark, base):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]
    urls = {r.page_id: r.url for r in Q.read(spark, base, "pages").collect()}
    got = {r.page_id: r for r in Q.judged_urls(spark, base).collect()}
    assert got.keys() == urls.keys()
    for page, url in urls.items():
        _, found, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules
                if f".{low(host)}".endswith(f".{h}") and path.startswith(p)]
        r = got[page]
        assert (r.host, r.path, r.rule) == (low(host), path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_exact_duplicates(spark, base, docs):
    groups = defaultdict(list)
    for i, t in docs.items():
        groups[low(t)].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in Q.exact_duplicates(spark, base).collect()}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_near_duplicates(spark, base, docs):
    sets = {i: shingle_set(t, 4) for i, t in docs.items()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                keep, gone = sorted((group[i], group[j]))
                group = {d: keep if g == gone else g for d, g in group.items()}
    got = {r.doc_id: tuple(r)[1:] for r in Q.near_duplicates(spark, base).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_toxic_documents(spark, base, docs):
    rows = Q.toxic_documents(spark, base).collect()
    assert {r.doc_id for r in rows} == docs.keys() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for r in rows)


def test_packed_pieces_and_mixing_rates(spark, base, docs):
    pieces, places = Q.packed_pieces(spark, base).collect(), defaultdict(list)
    assert {p.doc_id for p in pieces} == docs.keys()
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    rates = Q.mixing_rates(spark, base).collect()
    assert {r.doc_id for r in rates} == docs.keys() and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rates)


def test_nearest_vectors(spark, base):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in Q.read(spark, base, "embeddings").collect()}
    got = defaultdict(list)
    for r in Q.nearest_vectors(spark, base).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    assert got.keys() == {v for v in vectors if v % 100 == 0}
    for q, found in got.items():
        far = sorted((float(np.sqrt(((v - vectors[q])**2).sum())), i) for i, v in vectors.items() if i != q)
        hits += len({i for _, i in far[:10]} & set(found))
    assert hits >= 0.9 * 10 * len(got)


def test_pipeline_keeps_one_clean_document_of_each_text(spark, base, docs):
    table = Q.read(spark, base, "documents")
    clean = corpus_pipeline.drop_toxic(spark, table, base)
    once = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, clean, base), base)
    assert clean.columns == once.columns == table.columns
    toxic = {r.doc_id for r in Q.toxic_documents(spark, base).where("predicted = 1").collect()}
    assert {r.doc_id for r in clean.select("doc_id").collect()} == docs.keys() - toxic
    texts = [low(r.text) for r in once.collect()]
    assert len(texts) == len(set(texts))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, base).select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in once.select("doc_id").collect()}
