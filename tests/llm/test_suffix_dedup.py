"""Repeated passages against a dictionary of every passage, on small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from resalytics.llm.suffix_dedup import drop_repeated_passages, repeated_suffixes


def plain_search(texts: list[str | None], span: int) -> list[tuple[bytes, int, int]]:
    """Kept bytes, removed bytes and stretches of each text."""
    places = defaultdict(list)
    coded = [(text or "").encode() for text in texts]
    for number, text in enumerate(coded):
        for start in range(len(text) - span + 1):
            places[text[start : start + span]].append((number, start))
    gone = [bytearray(len(text)) for text in coded]
    for found in places.values():
        if len(found) > 1:
            for number, start in found:
                gone[number][start : start + span] = b"x" * span
    return [
        (bytes(byte for byte, removed in zip(text, marks) if not removed), marks.count(b"x"),
         len(marks.replace(b"\0", b" ").split()))
        for text, marks in zip(coded, gone)
    ]


def test_deep_shallow_sorting():
    rng = random.Random(5)
    for span in (8, 20, 33):
        for _ in range(60):
            data = b"".join(bytes(rng.choices(b"ab", k=rng.randint(1, 40))) * rng.randint(1, 3) for _ in range(20)) + bytes(span)
            suffixes = np.array(rng.sample(range(len(data) - span), min(200, len(data) - span)))
            places = defaultdict(list)
            for suffix in suffixes.tolist():
                places[data[suffix : suffix + span]].append(suffix)
            expected = [sorted(found) for _, found in sorted(places.items()) if len(found) > 1]
            assert [sorted(equal) for equal in repeated_suffixes(data, suffixes, span)] == expected


@pytest.mark.parametrize("crowded", [5000, 1])
def test_every_repeated_passage_goes(spark, crowded):
    rng = random.Random(11)
    parts = ["".join(rng.choices("abcdé ", k=rng.randint(5, 90))) for _ in range(12)] + ["z" * 70, "ab" * 40]
    texts = [None, "", "short", "short"]
    for _ in range(60):
        texts.append("".join(rng.choice(parts)[rng.randint(0, 9) :] + "".join(rng.choices("xyz", k=rng.randint(0, 4))) for _ in range(rng.randint(0, 8))))
    texts += texts[-3:]
    rows = [(i if i % 7 else None, text, i, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, nth int, kept string")
    left = drop_repeated_passages(documents, span=24, gram=12, crowded=crowded)
    assert left.columns == ["doc_id", "text", "nth", "n_bytes", "kept", "n_removed", "n_spans"]
    found = {r.nth: (bytes(r.kept), r.n_removed, r.n_spans) for r in left.collect()}
    assert [found[i] for i in range(len(texts))] == plain_search(texts, 24)
    assert drop_repeated_passages(documents.limit(0)).count() == 0
