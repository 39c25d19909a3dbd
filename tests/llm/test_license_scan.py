"""License notices against a plain search of every stretch, and in a text that repeats a whole license."""

from __future__ import annotations

import random
import re

from retentio.llm import license_scan
from tests.conftest import spark
from tests.llm.test_dedup import frame


def shingle_list(text: str) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + 3]) for i in range(len(words) - 2)]


def test_notices_equal_a_search_of_every_stretch(spark):
    """Templates and texts are made up; some copies lose more words than a match allows."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(400)]
    templates = {f"L{i}": rng.choices(vocabulary, k=rng.choice((3, 12, 60, 90))) for i in range(40)}
    texts = [None, "", "w1 w2", " ".join(templates["L0"])]
    for _ in range(160):
        words = list(rng.choice(list(templates.values())))
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = "altered"
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(50)) + words + rng.choices(vocabulary, k=rng.randrange(50))))
    expected = set()
    for i, text in enumerate(texts):
        have = shingle_list(text or "")
        for name, words in templates.items():
            wanted = shingle_list(" ".join(words))
            distinct = set(wanted)
            if any(len(distinct & set(have[a:a + len(wanted)])) >= 0.8 * len(distinct) for a in range(len(have))):
                expected.add((i, name))
    table = spark.createDataFrame([(n, " ".join(w)) for n, w in templates.items()], "license_id string, text string")
    found = license_scan.scan(frame(spark, enumerate(texts)), table).collect()
    assert {(r.id, r.license_id) for r in found} == expected and len(expected) > 80
    assert license_scan.scan(frame(spark, enumerate(texts)), table.limit(0)).count() == 0


def test_every_copy_of_a_long_license_is_found(spark):
    """Copies cross the borders of the windows that a text is cut into."""
    full = {i: t for i, t, _ in license_scan.common_notices() if len(t) > 5000}["Apache-2.0"]
    words = len(shingle_list(full)) + 2
    docs = frame(spark, [(1, f"{full}\n" * 30)])
    found = [r for r in license_scan.scan(docs, license_scan.notices(spark)).collect() if r.license_id == "Apache-2.0"]
    assert sorted(r.start_word for r in found) == [words * i for i in range(30)]
