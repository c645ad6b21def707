"""Near-duplicate vectors: sort by random hashes, compare neighbours, repeat.

Each pass gives every vector 64 sign bits of random projections and orders the
vectors lexicographically by them, so similar vectors tend to sit close
together. Every vector is compared with the next ones in that order, within a
fixed window, by exact cosine; the pairs found in all passes are united into
components. Several passes with other projections find what one misses. The
more vectors there are, the more of them come between two similar ones, so the
number of passes grows with the table (about with the fourth root at a cosine
of 0.9) and a pair is found with the same chance at every size.

The order is cut into blocks by position, each with the start of the next one
attached, so a block is bounded whatever the hashes look like and no window is
lost at an edge. Equal vectors are merged first: a million copies are one.

A second, exact step then counts links inside each component (every link lies
in one), in tiles of bounded size, so that a group of near copies larger than
the window still gets its full count.

Defined results: a vector that is NULL, all zero, or holds NULL or non-finite
components links with nothing, not even its copies; a vector shorter than the
others counts as filled up with zeros; rows that repeat a `vec_id` count as
vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalytics.llm.union import edges, join_labels
from resalytics.operators.components import connected_components
from resalytics.session import materialize

MIN_COSINE = 0.9
#: Chance of finding a pair that is just similar enough and has no other neighbours, at least.
FOUND = 0.99
#: Passes made together, and the fewest that are made: bounds the vectors dealt out at a time.
PASSES = 16
WINDOW = 256
BLOCK = 2048
TILE = 2048
SEED = 42
POSITION_BITS = 33  # monotonically_increasing_id: partition number above, row number below


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stack(vectors: pd.Series) -> np.ndarray:
    """The vectors as double-precision rows, shorter ones filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def directions(vectors: pd.Series) -> np.ndarray:
    rows = stack(vectors)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares of tiny or huge components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(n: int, min_cosine: float, window: int) -> int:
    """Passes that find a pair at `min_cosine` among `n` evenly spread vectors with a chance of `FOUND`.

    Two vectors agree in a sign bit with a chance of one less their angle over
    pi. If they agree in the first log2(n / window) bits, no more than a window
    of vectors shares those bits, so the pass compares the two.
    """
    agree = 1 - math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi
    met = agree ** math.log2(max(n / window, 1))
    if met >= FOUND:
        return PASSES
    needed = math.log(1 - FOUND) / math.log1p(-met) if met > 0 else n / window
    return PASSES * max(1, math.ceil(needed / PASSES))


def _codes(batches: Iterator[pd.DataFrame], passes: int, seed: int) -> Iterator[pd.DataFrame]:
    """For every vector and pass, the sign bits of 64 random projections as one number."""
    for batch in batches:
        rows = directions(batch["vector"])
        # Drawn row by row: a component has the same projections in every batch.
        planes = np.random.default_rng(seed).standard_normal((rows.shape[1], passes * 64))
        codes = np.packbits(rows @ planes > 0, axis=1).view(">i8").astype(np.int64)
        yield pd.DataFrame(
            {
                "sweep": np.tile(np.arange(passes, dtype=np.int32), len(rows)),
                "code": codes.ravel(),
                "node": np.repeat(batch["node"].to_numpy(), passes),
            }
        )


def _window_links(block: pd.DataFrame, min_cosine: float, window: int, own: int) -> pd.DataFrame:
    """Links between each of a block's own rows and the next `window` ones."""
    block = block.sort_values("position")
    nodes, rows = block["node"].to_numpy(), directions(block["vector"])
    own = int((block["position"] < block["block"].iloc[0] * own + own).sum())
    labels = np.arange(len(rows))
    for start in range(0, own, window):
        near = rows[start : min(start + window, own)] @ rows[start : start + 2 * window].T >= min_cosine
        i, j = np.nonzero(near)
        ahead = (i < j) & (j <= i + window)
        join_labels(labels, start + i[ahead], start + j[ahead])
    src, dst = edges(labels, nodes)
    return pd.DataFrame({"src": src, "dst": dst})


def _sweep_links(classes: DataFrame, min_cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """Edges between classes found in the windows of `passes` passes."""
    coded = classes.select("node", "vector").mapInPandas(
        lambda batches: _codes(batches, passes, seed), "sweep int, code long, node long"
    )
    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(
        coded.repartitionByRange(n, "sweep", "code", "node")
        .sortWithinPartitions("sweep", "code", "node")
        .select("node", F.monotonically_increasing_id().alias("id"))
    ).withColumn("cut", F.shiftright("id", POSITION_BITS))
    # One row per partition of the sort: a bounded table.
    starts = ordered.groupBy("cut").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select(
        "cut", (F.sum("n").over(Window.orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("start")
    )
    position = F.col("start") + F.col("id").bitwiseAND((1 << POSITION_BITS) - 1)
    block, within = F.floor(F.col("position") / BLOCK), F.col("position") % BLOCK
    dealt = (
        ordered.join(F.broadcast(starts), "cut")
        .select("node", position.alias("position"))
        .withColumn(
            "block", F.explode(F.when((within < window) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block)))
        )
    )
    return (
        dealt.join(classes.select("node", "vector"), "node")
        .groupBy("block")
        .applyInPandas(lambda b: _window_links(b, min_cosine, window, BLOCK), "src long, dst long")
    )


def _count_links(tile: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For every class in the tile, how many vectors of other classes in it link with it."""
    counts = []
    for (_, low, high), group in tile.groupby(["component", "low", "high"]):
        rows, copies = directions(group["vector"]), group["copies"].to_numpy()
        near = rows @ rows.T >= min_cosine
        np.fill_diagonal(near, False)
        if low != high:  # pairs inside one part are counted by that part's own tile
            part = group["part"].to_numpy()
            near &= part[:, None] != part
        counts.append(pd.DataFrame({"node": group["node"].to_numpy(), "n": near @ copies}))
    return pd.concat(counts)


def _links_within(members: DataFrame, min_cosine: float) -> DataFrame:
    """Links of each class, counted exactly inside its component: `node` and `n`."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    buckets = members.count() // TILE + 1
    parts = F.ceil(F.col("size") / TILE)
    tiles = (
        members.join(sizes, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        # Small components share tasks; a large one's tiles are groups of their own.
        .withColumn(
            "bucket", F.when(parts > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(buckets)))
        )
    )
    counted = tiles.groupBy("bucket", "low", "high").applyInPandas(
        lambda tile: _count_links(tile, min_cosine), "node long, n long"
    )
    return counted.groupBy("node").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int | None = None, window: int = WINDOW
) -> DataFrame:
    """Component and number of links of every vector (`vec_id`, `embedding`).

    Returns `vec_id`, `n_links` (other vectors linked directly),
    `component_id` (the smallest `vec_id` reachable) and `kept`, true for one
    vector of each component. Makes as many passes as `passes_needed` says
    unless their number is given.
    """
    # A class is named by its smallest id.
    classes = materialize(
        vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
        .groupBy(F.col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    passes = passes or passes_needed(classes.count(), min_cosine, window)
    links = [
        _sweep_links(classes, min_cosine, min(PASSES, passes - first), window, SEED + first)
        for first in range(0, passes, PASSES)
    ]
    if len(links) > 1:  # one after the other, so that only one group's vectors are on the way at a time
        links = [materialize(found) for found in links]
    components = materialize(connected_components(reduce(DataFrame.unionByName, links)))
    counts = _links_within(components.join(classes, "node"), min_cosine)
    found = (
        classes.join(components, "node", "left")
        .join(counts, "node", "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = vectors.select("vec_id", "embedding").join(found, F.col("embedding") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
