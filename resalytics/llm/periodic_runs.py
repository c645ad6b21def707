"""Find stretches of a text that repeat the same words over and over, and cut them to one copy.

A run is a stretch of words in which every word equals the one `period` words
before it, that no neighbouring word continues, and that holds its period at
least four times. Each word of a run therefore occurs at least four times in
it. So the text is split at every word that is rarer than that within its
segment, and the parts again, since a word may be common in a text and rare in
a part of it. Ordinary prose falls apart within a few rounds; only what
survives is scanned for periods.

The scan takes one lag after the other. Words that equal the one a lag of q
later come in a stretch of 3q or more in a run of period q, so it is enough to
test every 3q-th place and to measure the stretch around those that match:
a segment of n words costs about n log n comparisons.

Texts are independent, so this is one pass over the rows without a shuffle.
The rounds of splitting run on all texts of a batch at once.

Defined results: words are separated by ASCII white space and compared as
written; a NULL, empty or blank text has no words, no runs and an empty
`collapsed`; rows are never merged, so repeated ones repeat their result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.llm.text import small_text_batches, whole_text

MIN_REPEATS = 4
MIN_WORDS = 6
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"struct<n_words: long, runs: array<{RUN}>, collapsed: string>"


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches that may hold runs, after splitting at rare words until nothing changes.

    `words` are word codes and `texts` says which text each belongs to, both in order.
    """
    places, segment = np.arange(len(words)), texts
    while len(places):
        keys = segment * (int(words.max()) + 1) + words[places]
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        common = count[which] >= MIN_REPEATS
        kept, of = places[common], segment[common]
        starts = np.flatnonzero(np.r_[True, (np.diff(kept) > 1) | (np.diff(of) != 0)]) if len(kept) else kept
        lengths = np.diff(np.r_[starts, len(kept)]) if len(kept) else kept
        long_enough = np.repeat(lengths >= MIN_WORDS, lengths)
        if common.all() and long_enough.all():
            return [(int(kept[s]), int(kept[s]) + int(n)) for s, n in zip(starts, lengths)]
        places, segment = kept[long_enough], np.repeat(np.arange(len(lengths)), lengths)[long_enough]
    return []


def _matching(words: np.ndarray, lag: int, place: int, step: int) -> int:
    """How many words from `place` on, in the direction of `step`, equal the one `lag` later."""
    found, size = 0, 32
    while True:
        if step > 0:
            here = words[place : min(place + size, len(words) - lag)]
            there = words[place + lag : place + lag + len(here)]
        else:
            first = max(0, place - size + 1)
            here = words[first : place + 1][::-1]
            there = words[first + lag : place + lag + 1][::-1]
        apart = np.flatnonzero(here != there)
        if len(apart):
            return found + int(apart[0])
        found += len(here)
        if len(here) < size:
            return found
        place += step * size
        size *= 4


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of one segment as (start, length, period), by start and then period."""
    n = len(words)
    runs: dict[tuple[int, int], int] = {}
    wide: list[tuple[int, int, int]] = []
    for lag in range(1, n // MIN_REPEATS + 1):
        need = max(MIN_WORDS, MIN_REPEATS * lag) - lag
        probes = np.arange(need - 1, n - lag, need)
        probes = probes[words[probes] == words[probes + lag]]
        # A run of period p also matches at 2p, 3p and so on: those are no runs of their own.
        wide = [run for run in wide if run[1] >= need + lag]
        for start, length, period in wide:
            if len(probes) and lag % period == 0:
                probes = probes[(probes < start) | (probes + lag >= start + length)]
        done = 0
        for probe in probes.tolist():
            if probe < done:
                continue
            start = probe + 1 - _matching(words, lag, probe, -1)
            done = probe + _matching(words, lag, probe, 1)
            if done - start >= need:
                length = done - start + lag
                runs[start, length] = lag
                wide.append((start, length, lag))
    return sorted((start, length, period) for (start, length), period in runs.items())


def find_in_batch(texts: pa.Array) -> pa.Array:
    """The struct `FOUND` of each text; none may be NULL."""
    split = pc.ascii_split_whitespace(texts)
    of = pc.list_parent_indices(split).to_numpy().astype(np.int64)
    words = split.flatten()
    real = pc.not_equal(words, "")
    words, of = words.filter(real), of[real.to_numpy(zero_copy_only=False)]
    firsts = np.searchsorted(of, np.arange(len(texts) + 1))

    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    found = [
        (start + first, length, period)
        for first, last in surviving_segments(codes, of)
        for start, length, period in runs_of(codes[first:last])
    ]
    start, length, period = np.array(found, np.int64).reshape(-1, 3).T
    # Words covered by a run after its first period go.
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    stay = np.cumsum(edges[:-1]) == 0
    left = np.searchsorted(of[stay], np.arange(len(texts) + 1)).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(stay))), " ")

    text_of_run = of[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - firsts[text_of_run]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    bounds = np.searchsorted(text_of_run, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(bounds), runs), collapsed],
        ["n_words", "runs", "collapsed"],
    )


def find_runs(documents: DataFrame) -> DataFrame:
    """`documents` (`text`, any more columns) with the runs of each text and the text without their repeats.

    Added, or replacing columns of that name: `n_words` (long), `runs` (array
    of start, length and period, counted in words from 0, by start and then
    period) and `collapsed`, the words that no run repeats, joined by one
    space.
    """
    small_text_batches(documents.sparkSession)

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return find_in_batch(texts)

    with_found = documents.withColumn("__found", found(whole_text()))
    return with_found.withColumns(
        {name: F.col(f"__found.{name}") for name in ("n_words", "runs", "collapsed")}
    ).drop("__found")
