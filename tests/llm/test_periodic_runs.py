"""Periodic runs against a search of every lag at every word, on small made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa

from resalytics.llm.periodic_runs import find_in_batch, find_runs
from resalytics.llm.queries import periodic_runs


def plain_search(words: list[str]) -> tuple[list[tuple[int, int, int]], str]:
    """Runs and collapsed text, by comparing every word with every later one."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first < len(words) - period:
            last = first
            while last < len(words) - period and words[last] == words[last + period]:
                last += 1
            if last > first and last - first + period >= max(6, 4 * period):
                runs.setdefault((first, last - first + period), period)
            first = max(last, first + 1)
    listed = sorted((start, length, period) for (start, length), period in runs.items())
    repeats = {i for start, length, period in listed for i in range(start + period, start + length)}
    return listed, " ".join(word for i, word in enumerate(words) if i not in repeats)


def test_every_run_is_found():
    rng = random.Random(7)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(0, 8)):
            words: list[str] = []
            while rng.random() < 0.85:
                words += rng.choices("abcdé", k=rng.randint(1, 6)) * rng.randint(1, 9)
            texts.append(words[: rng.choice([5, 50, 300])])
        spaced = ["".join(word + rng.choice([" ", "\n", "\x0b \t", "\r\x0c"]) for word in words) for words in texts]
        for words, found in zip(texts, find_in_batch(pa.array(spaced, pa.string())).to_pylist()):
            runs = [(run["start"], run["length"], run["period"]) for run in found["runs"]]
            assert (runs, found["collapsed"]) == plain_search(words)
            assert found["n_words"] == len(words)


def test_long_texts_take_no_quadratic_time():
    word_lists = [["a"] * 400_000, [f"w{i % 90_000}" for i in range(400_000)]]
    found = find_in_batch(pa.array([" ".join(words) for words in word_lists])).to_pylist()
    assert [[tuple(run.values()) for run in text["runs"]] for text in found] == [[(0, 400_000, 1)], [(0, 400_000, 90_000)]]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "no no no no no no yes", "x"), (4, "no no no no no no yes", "x"),
            (None, "to be or not", None), (5, "tick tock " * 4, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = find_runs(documents)
    assert found.columns == ["doc_id", "text", "runs", "n_words", "collapsed"]
    got = sorted((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed) for r in found.collect())
    assert got == [(0, 4, 0, "to be or not"), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 7, 1, "no yes"), (4, 7, 1, "no yes"),
                   (5, 8, 1, "tick tock")]
    digests = {r.doc_id: tuple(r)[1:6] for r in periodic_runs(documents).collect()}
    assert digests[5] == (1, 0, 8, 2, 4000) and digests[1] == (0, None, None, None, None)
    assert find_runs(documents.limit(0)).count() == 0
