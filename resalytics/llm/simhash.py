"""Near-duplicate documents by SimHash: fingerprints a few bits apart belong together.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Copies share a fingerprint and are merged first.
The distinct fingerprints are then compared exactly, in tiles: a tile holds
fingerprints with equally many ones, and two tiles are compared (exclusive-or
and bit count on whole blocks) only if their numbers of ones are no further
apart than the radius, since every differing bit changes that number by one at
most. Within a pair of tiles the same bound on the upper half's ones leaves out
most of the rest.

Comparing is quadratic in the number of distinct fingerprints, with a very
small constant (a billion pairs take about a second of one core) and bounded
memory: a task holds two tiles. Links leave a task as one edge per fingerprint.

Defined results: NULL and empty texts have the fingerprint zero and link like
any other; a text shorter than a shingle is one shingle; rows that repeat an id
with another text are documents of their own; a document without an id belongs
to a class but never names it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalytics.llm.text import digest, small_text_batches, whole_text
from resalytics.llm.union import edges, join_labels
from resalytics.operators.components import connected_components
from resalytics.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE = 32_768
#: Fingerprint pairs compared at a time: 2 MB of differences.
BLOCK = 1 << 18


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: str) -> DataFrame:
    """`doc_id` and `fingerprint` (long) of every document, and the columns named by `more`."""

    small_text_batches(documents.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text or "", shingle_words) for text in texts], dtype="int64")

    return documents.select("doc_id", *more, fingerprint("text").alias("fingerprint"))


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int):
    """Positions in `a` and `b` of all fingerprints at most `max_bits` apart, block by block.

    Each of the two arrays has one number of ones throughout.
    """
    upper_a, upper_b = np.bitwise_count(a >> np.uint64(32)), np.bitwise_count(b >> np.uint64(32))
    order_a, order_b = np.argsort(upper_a, kind="stable"), np.argsort(upper_b, kind="stable")
    upper_b = upper_b[order_b].astype(int)
    more = int(np.bitwise_count(b[:1])[0]) - int(np.bitwise_count(a[:1])[0])
    sorted_b = b[order_b]
    for ones in np.unique(upper_a):
        rows = order_a[upper_a[order_a] == ones]
        # x ones more in the upper half are more - x in the lower: |x| + |more - x| bits differ at least.
        first = np.searchsorted(upper_b, int(ones) - (max_bits - more) // 2, "left")
        last = np.searchsorted(upper_b, int(ones) + (max_bits + more) // 2, "right")
        columns = sorted_b[first:last]
        if not len(columns):
            continue
        step = max(1, BLOCK // len(columns))
        for start in range(0, len(rows), step):
            some = rows[start : start + step]
            near = np.bitwise_count(a[some][:, None] ^ columns) <= max_bits
            if near.any():
                i, j = np.nonzero(near)
                yield some[i], order_b[first + j]


def _fingerprint_classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """The class of each distinct `fingerprint` and the smallest `doc_id` in it, as `of`, `class` and `component_id`."""
    distinct = materialize(
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
        .withColumn("ones", F.bit_count("fingerprint").cast("int"))
    )
    # At most 65 rows: how many tiles the fingerprints with so many ones need.
    tiles_of = {row["ones"]: -(-row["count"] // TILE) for row in distinct.groupBy("ones").count().collect()}
    parts = F.create_map(*[F.lit(x) for pair in (tiles_of or {0: 1}).items() for x in pair])
    tiles = materialize(
        distinct.withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts[F.col("ones")]).cast("int"))
        .groupBy("ones", "part")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    right = tiles.toDF("ones_b", "part_b", "prints_b")
    pairs = (
        tiles.withColumn("ones_b", F.explode(F.sequence("ones", F.col("ones") + max_bits)))
        .join(right, "ones_b")
        .where((F.col("ones") < F.col("ones_b")) | (F.col("part") <= F.col("part_b")))
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        a, b = (np.asarray(row[name]).view(np.uint64) for name in ("prints", "prints_b"))
        labels = np.arange(len(a) + len(b))
        for i, j in close_pairs(a, b, max_bits):
            join_labels(labels, i, j + len(a))
        src, dst = edges(labels, np.concatenate([row["prints"], row["prints_b"]]))
        return pd.DataFrame({"src": src, "dst": dst})[src != dst]

    links = pairs.groupBy("ones", "part", "ones_b", "part_b").applyInPandas(compare, "src long, dst long")
    linked = materialize(
        distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
            F.col("fingerprint").alias("of"), F.coalesce("component", "fingerprint").alias("class"), "first"
        )
    )
    named = linked.groupBy("class").agg(F.min("first").alias("component_id"))
    return linked.drop("first").join(named, "class")


def near_duplicate_classes(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Class of every document (`doc_id`, `text`): those reachable by links of `max_bits` bits or fewer.

    Returns `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` of the class.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    classes = _fingerprint_classes(prints, max_bits)
    return prints.join(classes, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """`documents` with one row of each class: that of smallest `doc_id`, and of smallest digest if texts share it.

    A row without an id stays only where its class has no other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), digest(whole_text()).alias("text"))
    prints = materialize(fingerprints(documents.withColumn("__row", row), shingle_words, "__row"))
    classes = _fingerprint_classes(prints, max_bits)
    chosen = (
        prints.join(classes, F.col("fingerprint") == F.col("of"))
        .groupBy("class")
        .agg(F.min("__row").alias("__chosen"))
        .select("__chosen")
    )
    same = Window.partitionBy("__row").orderBy(F.lit(1))
    return (
        documents.withColumn("__row", row)
        .join(chosen.hint("shuffle_hash"), F.col("__row") == F.col("__chosen"), "left_semi")
        .withColumn("__nth", F.row_number().over(same))
        .where(F.col("__nth") == 1)
        .drop("__row", "__nth")
    )
