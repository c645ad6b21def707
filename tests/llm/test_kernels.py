"""The parts that run inside tasks or plan the work, against plain versions of themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from resalytics.llm.ann import _level, build_graph, search_graph
from resalytics.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, merge_piece, read_ranks, regex
from resalytics.llm.html_text import BoostedTrees, choose_elements, element_features, parse
from resalytics.llm.quality import BAD, GOOD, good_chances
from resalytics.llm.sharding import minimax_cuts
from resalytics.llm.simhash import close_pairs

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
TIKTOKEN = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abcdeéüß  \n\t.'0123日語🙂theing\x1c\x85\xa0")), max_size=80))
def test_merging_equals_tiktoken(text):
    ids = [token for piece in regex.findall(SPLIT_PATTERN, text) for token in merge_piece(piece.encode(), RANKS)]
    assert ids == TIKTOKEN.encode_ordinary(text)


def test_merging_a_very_long_piece():
    piece = "ab" * 20_000
    assert merge_piece(piece.encode(), RANKS) == TIKTOKEN.encode_ordinary(piece)


@given(st.lists(st.integers(1, 50), min_size=1, max_size=9), st.integers(1, 5))
def test_cuts_reach_the_smallest_capacity(sizes, shards):
    def largest(ends):
        return max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends))

    def best(rest, left):
        if left == 1 or len(rest) <= 1:
            return sum(rest)
        return min(max(sum(rest[:i]), best(rest[i:], left - 1)) for i in range(1, len(rest) + 1))

    ends = minimax_cuts(sizes, shards)
    assert len(ends) == shards and ends[-1] == len(sizes) and ends == sorted(ends)
    assert largest(ends) == best(sizes, shards)


def test_close_pairs_are_those_of_a_full_comparison():
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for p in prints]
    ones = {}
    for p in set(prints):
        ones.setdefault(p.bit_count(), []).append(p)
    found, expected = set(), {(a, b) for a in set(prints) for b in set(prints) if (a ^ b).bit_count() <= 4}
    for a in ones.values():
        for b in ones.values():
            if abs(a[0].bit_count() - b[0].bit_count()) <= 4:
                for i, j in close_pairs(np.array(a, np.uint64), np.array(b, np.uint64), 4):
                    found |= {(a[x], b[y]) for x, y in zip(i, j)}
    assert found == expected


def test_graph_search_finds_the_nearest():
    rng = np.random.default_rng(5)
    vectors = _level(rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1)))
    targets = np.pad(rng.standard_normal((100, 24)), ((0, 0), (0, 1))).astype(np.float32)
    found = search_graph(vectors, build_graph(vectors), targets, 128)
    true = np.argsort(-(targets @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(true, found)]) >= 0.9


def test_votes_alone_tell_good_from_bad():
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.8
    right = rng.random((5000, 4)) < [0.95, 0.9, 0.85, 0.8]
    votes = np.where(right == good[:, None], GOOD, BAD)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    guess = good_chances(patterns, counts.astype(float))[which.ravel()] > 0.5
    assert (guess == good).mean() > 0.93


def test_main_text_never_resumes_inside_a_lost_part():
    parents = [-1, 0, 1, 2, 1]  # page > article > aside > paragraph, article > paragraph
    assert choose_elements(parents, np.array([0.1, 0.9, 0.01, 0.7, 0.9])).tolist() == [False, True, False, False, True]


def test_pages_are_parsed_like_browsers_do():
    page, blocks = parse("<p><b>One\n two<br>three<p>Four &amp; <a href=x>five</a><script>var t='</p>'</script><div>six")
    assert [text for _, text in blocks] == ["One two three", "Four & five", "six"]
    assert element_features(page).shape[0] == len(page.tags)
    assert BoostedTrees().chances(element_features(page)).min() > 0.5
