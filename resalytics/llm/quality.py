"""Sort out junk documents without hand-made labels.

Simple labellers look at one trait each (symbols, capitals, repeated words,
variety of words, column marks, sentence ends) and vote good, bad or not at all.
None of them knows a language's words. They overlap and disagree. Expectation-maximisation estimates from
the votes alone how each labeller votes on good and on bad documents, and with
it how likely each combination of votes is to come from a good one. It needs
only the number of documents per combination, at most 729 counts over the
whole corpus.

Those likelihoods then serve as soft labels for a linear scorer on hashed word
shapes, which also judges documents on which the labellers are silent. It is
fitted on a bounded random sample and applied to every document in one pass.

Texts in other scripts are read as if they had the spaces, stops and capitals of
Latin ones: each character counts as a word where words are not set apart, and
the spaces that part sentences in Thai and Lao as stops.

Defined results: a NULL text is an empty one; a document without words has
nothing to say for it and is rejected; an empty corpus gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log
from operator import eq
from typing import NamedTuple
from unicodedata import category
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from resalytics.llm.text import small_text_batches
from resalytics.session import materialize

GOOD, SILENT, BAD = 0, 1, 2
#: Documents the scorer is fitted on, at most (about).
TRAINING_DOCUMENTS = 20_000
SHAPE_BUCKETS = 1024
KEEP_FROM = 0.5
#: With so many words, a text's own score counts as much as the corpus's share of good documents.
SHORT_TEXT = 10
SHAPES_KEPT = 100_000

SYMBOLS = b"#$%&*!<>{}~^=+\\|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COLUMN_MARKS = ("|", ";", "\t")
SENTENCE_ENDS = (b". ", b".\n", b"? ", b"?\n", b"! ", b"!\n")
#: Thai and Lao; these and Burmese, Khmer, kana and Chinese characters are written without spaces.
UNSTOPPED = "\u0e00-\u0eff"
UNSPACED = f"{UNSTOPPED}\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
#: These and Hebrew, Arabic, the scripts of India, Georgian, Ethiopic and Korean have no capitals.
CASELESS = f"{UNSPACED}\u0590-\u0dff\u10d0-\u137f\uac00-\ud7af"
#: Stops and commas of scripts that have their own.
STOPS = dict.fromkeys("。．।॥۔։።။។", ". ") | {"！": "! ", "？": "? ", "؟": "? "} | dict.fromkeys("，、،፣၊", ", ")
#: Texts with fewer words than this show their variety in full; longer ones need no more different words.
VARIED_WORDS = 400

#: What each labeller takes for good and for bad: shares of characters or words, ends included.
LABELLERS = {
    "symbols": ((0, 0.01), (0.05, 1)),
    "capitals": ((0, 0.1), (0.3, 1)),
    "repeats": ((0, 0.1), (0.3, 1)),
    "variety": ((0.3, 1), (0, 0.15)),
    "columns": ((0, 0.02), (0.15, 1)),
    "sentences": ((0.03, 0.5), (0, 0.01)),
}
OTHER_SCRIPT = re.compile(f"[{CASELESS}]")
SENTENCE_START = re.compile(rf"(^\s*|[.?!]\s+)(?=[{CASELESS}])")
SPACELESS = re.compile(f"(?=[{UNSPACED}])")
SPACE_FOR_STOP = re.compile(rf"(?<=[{UNSTOPPED}])\s+(?=[{UNSTOPPED}])")
LATIN_STOPS = str.maketrans(STOPS)


def readable(text: str | None) -> str:
    """The text with spaces between words, stops and a capital ahead of each sentence, if its script lacks them."""
    if not text or text.isascii() or not OTHER_SCRIPT.search(text):
        return text or ""
    text = SPACE_FOR_STOP.sub(". ", text.translate(LATIN_STOPS))
    return SENTENCE_START.sub(r"\1A", SPACELESS.sub(" ", text))


def traits(text: str) -> tuple[float, ...]:
    """The share each of `LABELLERS` looks at."""
    raw, words = text.encode(), text.split()
    characters, n = max(len(raw), 1), max(len(words), 1)
    return (
        1 - len(raw.translate(None, SYMBOLS)) / characters if raw else 0.0,
        1 - len(raw.translate(None, CAPITALS)) / characters if raw else 0.0,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / min(n, VARIED_WORDS),
        sum(map(words.count, COLUMN_MARKS)) / n,
        (sum(map(raw.count, SENTENCE_ENDS)) + raw.endswith((b".", b"?", b"!"))) / n,
    )


def votes(text: str) -> int:
    """The labellers' votes as the digits of one number in base three."""
    code = 0
    for value, (good, bad) in zip(traits(text), LABELLERS.values()):
        vote = GOOD if good[0] <= value <= good[1] else BAD if bad[0] <= value <= bad[1] else SILENT
        code = 3 * code + vote
    return code


def good_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance that a document with each combination of votes is good.

    `patterns` has a row per combination and a column per labeller. Starts from
    labellers that are somewhat better than chance, so "good" keeps its meaning.
    """
    shown = np.eye(3)[patterns]  # combination, labeller, vote
    chance = np.where((patterns == BAD).any(1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([chance, 1 - chance]) * counts
        # How often each labeller casts each vote on good and on bad documents; the small
        # additions say that votes follow the truth before anything is known.
        habits = np.einsum("cp,plv->clv", weights, shown) + np.array([[[2, 1, 0.5]], [[0.5, 1, 2]]])
        habits /= habits.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1) / (weights.sum() + 2)
        fit = np.log(prior)[:, None] + np.einsum("plv,clv->cp", shown, np.log(habits))
        new = 1 / (1 + np.exp(np.clip(fit[1] - fit[0], -50, 50)))
        if np.abs(new - chance).max(initial=0) < 1e-6:
            break
        chance = new
    return chance


class Signs(dict):
    """The sign that stands for a character in a word's shape: a, A or 9, or the character itself."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        kind = category(character)
        # Letters without case, and marks that belong to a letter, stand for small letters.
        sign = "A" if kind in ("Lu", "Lt") else "a" if kind[0] in "LM" else "9" if kind[0] == "N" else character
        self[code] = sign
        return sign


SIGNS = Signs()
SIGN_RUN = re.compile(r"([aA9])\1+")


def word_shapes(text: str) -> list[str]:
    """The words with runs of small letters, capitals and digits reduced to one sign each.

    A word said again next has the shape "=".
    """
    words = text.split()
    shapes = SIGN_RUN.sub(r"\1", text.translate(SIGNS)).split()
    return ["=" if word == after else shape for shape, word, after in zip(shapes, words, [*words[1:], ""])]


class ShapeBuckets(dict):
    """The hashed bucket of each shape, computed on first use; emptied when full."""

    def __missing__(self, shape: str) -> int:
        if len(self) >= SHAPES_KEPT:
            self.clear()
        bucket = self[shape] = crc32(shape.encode()) % SHAPE_BUCKETS
        return bucket


BUCKETS = ShapeBuckets()


def shape_shares(text: str) -> dict[int, float]:
    """Share of each bucket among the words' shapes."""
    counts = Counter(map(BUCKETS.__getitem__, word_shapes(text)))
    total = counts.total()
    return {bucket: count / total for bucket, count in counts.items()}


class Scorer(NamedTuple):
    """A linear score on word shapes, turned into a chance from 0 to 1.

    `prior` is the score of a document nothing is known about; a text of a few
    words stays near it.
    """

    weights: list[float] = [0.0] * SHAPE_BUCKETS
    intercept: float = 0.0
    prior: float = 0.0

    def chance(self, text: str) -> float:
        n = len(text.split())
        if not n:
            return 0.0
        own = sum(share * self.weights[bucket] for bucket, share in shape_shares(text).items()) + self.intercept
        score = (n * own + SHORT_TEXT * self.prior) / (n + SHORT_TEXT)
        return 1 / (1 + exp(-max(-50.0, min(50.0, score))))


@F.pandas_udf(IntegerType())
def _votes(texts: pd.Series) -> pd.Series:
    return pd.Series([votes(readable(text)) for text in texts], dtype="int32")


@F.udf(VectorUDT())
def _shares(text):
    return Vectors.sparse(SHAPE_BUCKETS, shape_shares(readable(text)))


def fit_scorer(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Scorer:
    """The scorer for `documents` (`doc_id`, `text`)."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 11) / F.lit(float(1 << 53))
    combinations = documents.groupBy(_votes("text").alias("votes")).count().collect()
    if not combinations:
        return Scorer()
    codes = np.array([row["votes"] for row in combinations])
    counts = np.array([row["count"] for row in combinations], float)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3
    chances = good_chances(patterns, counts)
    good = (chances @ counts + 1) / (counts.sum() + 2)
    # One row per combination: a bounded table.
    labels = documents.sparkSession.createDataFrame(
        list(zip(codes.tolist(), chances.tolist())), "votes int, chance double"
    )

    sample = documents.where(drawn < min(1.0, training_documents / counts.sum()))
    sample = sample.select(_votes("text").alias("votes"), _shares("text").alias("features"))
    chance = F.greatest(F.least("chance", F.lit(0.999)), F.lit(0.001))
    soft = F.array(
        F.struct(F.lit(1.0).alias("label"), chance.alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - chance).alias("weight")),
    )
    training = materialize(sample.join(F.broadcast(labels), "votes").select("features", F.explode(soft).alias("soft")))
    training = training.select("features", "soft.*")
    if training.isEmpty():
        return Scorer()
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(training)
    return Scorer(model.coefficients.toArray().tolist(), model.intercept, log(good / (1 - good)))


def score_quality(documents: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """`documents` (`doc_id`, `text`, any more) with `quality` from 0 to 1 and `kept`.

    Fits a scorer on the documents unless one is given.
    """
    small_text_batches(documents.sparkSession)
    scorer = documents.sparkSession.sparkContext.broadcast(scorer or fit_scorer(documents))

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([scorer.value.chance(readable(text)) for text in texts], dtype=float)

    return documents.withColumn("quality", quality("text")).withColumn("kept", F.col("quality") >= KEEP_FROM)
