"""Packing, toxicity, mixing, archives, URL rules, license notices and nearest vectors."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retentio.llm import license_scan, mixing, neighbours, packing, queries, toxicity, url_rules, warc
from retentio.llm.url_rules import Rule
from tests.conftest import spark
from tests.llm.test_dedup import frame, sentence


def test_packing_holds_every_token_once(spark):
    rng = random.Random(1)
    texts = [None, "", "Hello  world \n ", "a <|endoftext|> b", *(sentence(rng, rng.randrange(1, 160)) for _ in range(60))]
    pieces = packing.pack_documents(frame(spark, enumerate(texts)), queries.ranks_file(), capacity=128, keep_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    places, ids = defaultdict(list), defaultdict(dict)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        places[p.sequence_id].append((p.offset, p.length))
        ids[p.id][p.piece] = (p.start, np.frombuffer(p.ids, "<u4").tolist())
    for i, text in enumerate(texts):
        whole = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((ids[i][k][1] for k in sorted(ids[i])), []) == whole
        assert all(len(ids[i][k][1]) == 128 for k in ids[i] if k)
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(places) <= 1.1 * sum(p.length for p in pieces) / 128 + 1


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng, rows, labels = random.Random(2), [], []
    for i in range(300):
        parts, toxic = [sentence(rng, 8) for _ in range(rng.randrange(2, 9))], i % 4 == 0
        if toxic:  # invented insults stand for toxic language
            parts.insert(rng.randrange(len(parts)), "you " + rng.choice(["grobnik", "flurzhead", "snarvling"]) + " there")
        rows.append((i, ". ".join(parts) + "."))
        labels.append((i, int(toxic)))
    docs = frame(spark, rows + [(900, None), (901, "")])
    known = spark.createDataFrame([*labels[:200], (None, 1), (950, None)], "doc_id long, toxic int")
    found = {r.id: r for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    assert all((found[i].score >= 0.7) == bool(t) for i, t in labels[200:])
    assert found[200].sentences[0].text.startswith("you ") and len(found[200].sentences) == 1
    assert 0 <= found[900].score == found[901].score < 0.5
    nothing = toxicity.score(docs, toxicity.train(docs, known.limit(0)))
    assert nothing.agg(F.max("score")).first()[0] < 0.5


def test_a_long_clean_text_is_not_toxic(spark):
    rng, rows, labels = random.Random(3), [], []
    for i in range(300):
        parts = [sentence(rng, 8) for _ in range(rng.randrange(2, 9))]
        if i % 4 == 0:  # invented insults stand for toxic language
            parts.append("you " + rng.choice(["grobnik", "flurzhead", "snarvling"]))
        rows.append((i, ". ".join(parts) + "."))
        labels.append((i, int(i % 4 == 0)))
    clean = "".join(sentence(rng, 8) + ". " for _ in range(100_000))
    docs = frame(spark, [*rows, (900, clean), (901, clean + "you grobnik."), (902, "mu1.")])
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.id: r for r in toxicity.score(docs.where("doc_id >= 900"), model).collect()}
    assert found[900].score == found[902].score < 0.5 and not found[900].sentences
    assert found[901].score >= 0.7 and [s.text for s in found[901].sentences] == ["you grobnik."]


def test_mixing_reaches_the_targets(spark):
    rng = random.Random(4)
    words = {"x": ["uvu", "vuv", "uuv"], "y": ["krk", "rkr", "kkr"]}
    rows = [(i, " ".join(rng.choice(words["x" if i % 4 else "y"]) for _ in range(rng.randrange(5, 60)))) for i in range(200)]
    docs = frame(spark, [*rows, (900, None)])
    labelled = spark.createDataFrame([(i, "x" if i % 4 else "y") for i in range(80)] + [(None, "x")], "id long, domain string")
    model = mixing.train_classifier(docs, labelled)
    members = mixing.stored(mixing.memberships(docs, model), "members")
    totals = dict(zip(model.domains, mixing.expected_totals(members, model)))
    targets = {"x": totals["x"] / 2, "y": totals["y"] * 3}
    mixing.fit_rates(members, model, targets)
    reached = dict(zip(model.domains, mixing.expected_totals(members, model)))
    assert all(abs(reached[d] - t) < 0.01 * t for d, t in targets.items())
    assert mixing.document_rates(members, model).agg(F.min("rate")).first()[0] >= 0
    repeated = mixing.repeat_documents(docs, model)
    assert repeated.columns == docs.columns
    counts = repeated.where("doc_id < 200 and doc_id % 4 = 0").groupBy("doc_id").count().agg(F.avg("count")).first()[0]
    assert 2.7 < counts < 3.3


@pytest.mark.parametrize("least_rate", [0.0, 1.0])
def test_targets_out_of_reach_are_approached_as_closely_as_possible(spark, least_rate):
    """The fit ends where a plain solver ends that takes many more steps, within 2 % of each domain."""
    rng = np.random.default_rng(3)
    shares, tokens = rng.dirichlet([0.4] * 3, 300), rng.integers(0, 200, 300)
    rows = [(i, 0, int(n), p.tolist()) for i, (p, n) in enumerate(zip(shares, tokens))]
    members = spark.createDataFrame(rows, "id long, key long, n_tokens long, posteriors array<double>")
    model = mixing.DomainModel(["a", "b", "c"], np.zeros((mixing.FEATURES + 1, 3), np.float32))
    present = tokens @ shares
    wanted = present * [0.2, 0.7, 1.5]
    mixing.fit_rates(members, model, dict(zip("abc", wanted)), least_rate)
    rates = np.ones(300)
    for _ in range(20_000):
        rates = np.maximum(least_rate, rates - shares @ (((rates * tokens) @ shares - wanted) / present))

    found = model.rates(shares)
    reached, best = (found * tokens) @ shares, (rates * tokens) @ shares
    assert found.min() >= least_rate and (np.abs(reached - best) <= 0.02 * present).all()
    assert np.allclose([model.misses[d] for d in "abc"], reached / wanted - 1)


def test_archive_round_trip_marks_revisits(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (5, "http://b/\r\nX: y", "same"), (3, "http://c/WARC/1.1", "sa\r\n\r\nme é\0"), (4, "u", None), (2, "v", "")]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archive(spark, path).collect()}
    assert {i: (r.type, r.refers_to, r.payload_length) for i, r in found.items()} == {
        1: ("revisit", "urn:page:5", 4), 5: ("response", None, 4), 3: ("response", None, 12), 4: ("response", None, 0),
        2: ("revisit", "urn:page:4", 0)}
    assert found[3].payload.decode() == pages[2][2] and found[1].payload_digest == warc.sha1_base32(b"same")


@pytest.mark.parametrize("wrap", [lambda r: r, lambda r: gzip.compress(r)])
def test_salvage_recovers_records_after_damage(wrap):
    records = [wrap(warc.record_bytes(f"urn:page:{i}", "u", f"text {i} ".encode() * 30, None)) for i in range(5)]
    broken = bytearray(records[1])
    broken[-40] ^= 255  # deliberately corrupted for the test
    data = b"junk" + records[0] + bytes(broken) + records[2] + records[3][:len(records[3]) // 2] + records[4]
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if "record_id" in r] == ["urn:page:0", "urn:page:2", "urn:page:4"]
    gaps = [(r["offset"], r["length"]) for r in found if r.get("problem")]
    at = 4 + len(records[0])
    assert gaps == [(0, 4), (at, len(broken)), (at + len(broken) + len(records[2]), len(records[3]) // 2)]
    assert sum(r["length"] for r in found) == len(data) and not list(warc.salvage(b""))


@pytest.mark.parametrize("truncated", [True, False])
def test_salvage_keeps_the_records_before_damage_in_a_member(truncated):
    rng = random.Random(8)
    records = [warc.record_bytes(f"urn:page:{i}", "u", rng.randbytes(3000), None) for i in range(100)]
    member = gzip.compress(b"".join(records[:99]))
    if truncated:
        member = member[:len(member) // 2]
    else:  # deliberately corrupted for the test: an unknown kind of block after half of the records
        packer = zlib.compressobj(wbits=31)
        member = packer.compress(b"".join(records[:50])) + packer.flush(zlib.Z_FULL_FLUSH) + b"\xff" * 5000
    for after in (b"", gzip.compress(records[99])):
        found = list(warc.salvage(member + after))
        kept = [r["record_id"] for r in found if "record_id" in r]
        last = ["urn:page:99"] if after else []
        assert len(kept) >= 49 and kept == [f"urn:page:{i}" for i in range(len(kept) - len(last))] + last
        gap, = [r for r in found if r.get("problem")]
        assert gap["offset"] == found[0]["length"] and gap["offset"] + gap["length"] == len(member)


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(6)
    rules = [*queries.SITE_RULES, Rule("*/private*", "block", 2)]
    hosts = ["org", "Example.org", "a.example.org", "notexample.org", "x.com", "adult-b.example.net", "com"]
    paths = ["", "/", "/es/1", "/en/12", "/en/2", "/fr/?q", "/de/x#a", "/DE/", "/a/private1", "?/fr/"]
    urls = [None, "", "no scheme.org/", "http://", *(f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300))]
    found = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for r in found:
        host, path = url_rules.host_and_path(urls[r.id])
        fits = [x for x in rules if x.regex().match(host + path)]
        best = max(fits, key=lambda x: (x.rank, len(x.pattern)), default=None)
        assert (r.host, r.path, r.pattern, r.verdict) == (host, path, best and best.pattern, best.verdict if best else "allow")
    assert url_rules.host_and_path("HTTP://Ä.Org?x/y") == ("Ä.org", "")


def test_long_blanks_keep_the_ids_of_the_tokenizer():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.load_encoding(queries.ranks_file())
    blank = " " * 1_000_000
    for text in (blank, f"a{blank}b", f"a {blank}\n!c", f"{blank}<|endoftext|> x", f"x\u3000{blank}\n"):
        ids = np.frombuffer(packing.token_ids(encoder, text), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_license_notices_are_located(spark):
    rng = random.Random(7)
    before, after = sentence(rng, 40), sentence(rng, 30)
    docs = frame(spark, [
        (1, f"{before} Licensed under the APACHE License, version 2.0. {after}"), (2, before), (3, None), (4, ""),
        (5, "All rights reserved."), (6, f"This work is licensed under the GNU General Public License, version 2. {after}"),
        (7, "Released under the MIT License. " * 2)])
    found = license_scan.scan(docs, license_scan.notices(spark)).collect()
    assert {(r.id, r.license_id, r.start_word) for r in found} == {
        (1, "Apache-2.0", 40), (5, "reserved", 0), (6, "GPL-2.0", 0), (7, "MIT", 0), (7, "MIT", 5)}
    assert license_scan.scan(docs.limit(0), license_scan.notices(spark)).count() == 0


def test_usual_license_forms_are_named_with_their_version(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or any later version.")
    full = {i: t for i, t, _ in license_scan.common_notices() if len(t) > 5000}
    texts = {
        "Licensed under the MIT License": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including": "MIT",
        gnu.format("General", 2): "GPL-2.0", gnu.format("General", 3): "GPL-3.0", gnu.format("Lesser General", 3): "LGPL-3.0",
        "It is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under the GNU General Public License, version 4.": None,
        **{t: i for i, t in full.items()}}
    found = defaultdict(set)
    for r in license_scan.scan(frame(spark, enumerate(texts)), license_scan.notices(spark)).collect():
        found[r.id].add(r.license_id)
    assert [found[i] - {"reserved"} for i in range(len(texts))] == [{x} - {None} for x in texts.values()]


@pytest.mark.parametrize("block_rows", [50_000, 150])
def test_nearest_vectors_reach_most_true_neighbours(spark, block_rows):
    rng = np.random.default_rng(9)
    points = rng.standard_normal((8, 16))[rng.integers(0, 8, 1200)] * 2 + rng.standard_normal((1200, 16))
    points[100:140] = points[100]
    rows = [(i, [float(x) for x in np.float32(p)]) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.search(table, F.col("vec_id") % 100 == 0, block_rows=block_rows).collect()
    x, got, hits = np.float32(points).astype(float), defaultdict(list), 0
    for r in sorted(found, key=lambda r: r.rank):
        got[r.query_id].append(r.id)
        assert abs(r.score - np.sqrt(((x[r.id] - x[r.query_id])**2).sum())) < 1e-12
    for q in range(0, 1200, 100):
        far = ((x - x[q])**2).sum(1)
        far[q] = np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(1200), far))[:10].tolist()))
    assert set(got) == set(range(0, 1200, 100)) and hits >= 0.9 * 120
    assert got[100] == list(range(101, 111))
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("block_rows", [50_000, 150])
def test_repeated_vectors_hide_no_neighbours(spark, block_rows):
    points = np.random.default_rng(10).standard_normal((1200, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    often = table.where("vec_id % 7 = 1").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(12)))).drop("copy")
    once, repeated = (sorted(neighbours.search(t, F.col("vec_id") % 100 == 0, block_rows=block_rows).collect())
                      for t in (table, table.union(table).union(often)))
    assert len(once) == 120 and repeated == once
