"""Mix a corpus to target shares of sources, languages and topics.

The corpus is first counted into cells, one per combination of source, language
and topic. Iterative proportional fitting then scales the cells' token weights
to one marginal after the other until all of them hold at once. The weights
add up to the mixture's budget of tokens, and a cell's weight over its tokens is
the probability with which its documents are kept. No document is ever needed
twice: a value with fewer tokens than its target asks for is kept whole, and the
other values share the rest of the budget by their targets. A rare value thus
never decides how much of the others is drawn.

Less than everything is drawn only if a budget is stated. `top_up` meets the
targets without leaving anything out: it repeats documents of rarer values.

Whether a document is kept depends on a hash of its id and that probability:
the choice is the same in every run and after a lost executor. Documents
without an id are told apart by their text.

Defined results: NULL sources, languages or topics are values of their own; a
document without words is kept with its cell's probability; a value that the
stated targets leave out gets no weight; an empty corpus stays empty.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalytics.llm.text import WORD, whole_text
from resalytics.session import materialize

DIMENSIONS = ("source", "lang", "topic")
#: Exponent that flattens the corpus's own shares where no target shares are stated.
FLATTEN = 0.9
#: How often `top_up` takes a document at most: texts seen more often than that teach a model little.
REPEATS = 4
#: Up to so many cells are raked in one task and broadcast to the documents.
SMALL_CELLS = 100_000

NAMELESS = "__nameless"
#: A cell of which more than this part is to be drawn is kept whole: the rest is rounding.
WHOLE = 1 - 1e-6

#: What tells that a text states a licence, in any letter case.
LICENCE_MARKS = ("licensed under", "all rights reserved", "copyright")
#: An e-mail address, from the last character before its @.
ADDRESS = r"[A-Za-z0-9._-]@[A-Za-z0-9-]+\.[A-Za-z]"


def rough_topic(text: str | Column = "text") -> Column:
    """A topic for corpora that carry none: the first of licensing, contact and tabular that fits, else prose."""
    text = whole_text(text)
    licence = reduce(or_, [F.contains(F.lower(text), F.lit(mark)) for mark in LICENCE_MARKS])
    # Few texts have an @, and looking for one is much quicker than matching the pattern.
    address = F.contains(text, F.lit("@")) & text.rlike(ADDRESS)
    return (
        F.when(licence, "licensing")
        .when(address, "contact")
        .when(F.contains(text, F.lit(" | ")), "tabular")
        .otherwise("prose")
    )


def measure(documents: DataFrame) -> DataFrame:
    """`documents` with `n_tokens` (words) and `topic`: their own where they have that column, else `rough_topic`.

    Also a hash of the text in `NAMELESS` for those without a `doc_id`, which `draw` uses up.
    """
    topic = F.col("topic") if "topic" in documents.columns else rough_topic()
    counted = {"topic": topic, "n_tokens": F.regexp_count(whole_text(), F.lit(WORD)).cast("long")}
    if "doc_id" in documents.columns:
        counted[NAMELESS] = F.when(F.col("doc_id").isNull(), F.xxhash64(whole_text()))
    return documents.withColumns(counted)


def rake(
    cells: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    flatten: float = FLATTEN,
    tolerance: float = 1e-6,
    max_rounds: int = 60,
    budget: float | None = None,
) -> DataFrame:
    """Add `weight` to `cells` (the dimensions and `tokens`) so that all marginals meet their targets.

    With a `budget` the weights add up to it and no cell weighs more than its
    tokens; without one they add up to one, whatever the cells hold.

    `targets` maps a dimension to its values' shares, which need not add up to
    one. A dimension without any gets its own token sums to the power
    `flatten`. Targets that contradict each other cannot all be met; the last
    round's weights are returned then.
    """
    targets = targets or {}
    goals = {}
    for name in DIMENSIONS:
        own = F.sum("tokens").over(Window.partitionBy(name))
        if name in targets:
            shares = F.create_map(*[F.lit(x) for pair in targets[name].items() for x in pair])
            own = F.coalesce(shares[F.col(name)], F.lit(0.0)) if targets[name] else F.lit(0.0)
        goals[name] = own if name in targets else F.pow(own, F.lit(flatten))
    raked = cells.withColumns({f"goal_{name}": goal.cast("double") for name, goal in goals.items()})
    tokens = F.col("tokens").cast("double")
    if budget is None:
        raked = raked.withColumns({"room": F.lit(float("inf")), "weight": tokens})
    else:
        wanted = reduce(and_, [F.col(f"goal_{name}") > 0 for name in DIMENSIONS])
        raked = raked.withColumn("room", F.when(wanted, tokens).otherwise(0.0)).withColumn("weight", F.col("room"))
    raked, total = _share_out(raked, budget)

    for _ in range(0, max_rounds, 4):
        for name in DIMENSIONS * 4:
            value, full = Window.partitionBy(name), F.col("weight") >= F.col("room")
            whole = F.sum(F.when(full, F.col("weight")).otherwise(0.0)).over(value)
            free = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(value)
            raked = raked.withColumns({"whole": whole, "free": free})
            held, goal = F.col("whole") + F.col("free"), F.col(f"goal_{name}")
            # Too much is taken from all cells alike; what is missing can only come from those with room left.
            factor = (
                F.when((held >= goal) & (held > 0), goal / held)
                .when(F.col("free") > 0, (goal - F.col("whole")) / F.col("free"))
                .otherwise(1.0)
            )
            raked = raked.withColumn("weight", F.least("room", F.col("weight") * factor))
        raked = materialize(raked.drop("whole", "free"))
        gaps = [F.abs(F.sum("weight").over(Window.partitionBy(n)) - F.col(f"goal_{n}")) for n in DIMENSIONS]
        gap = raked.select(F.greatest(*gaps).alias("gap")).agg(F.max("gap")).first()[0]
        if gap is None or gap < tolerance * total:
            break
    return raked.drop("room", *[f"goal_{name}" for name in DIMENSIONS])


def _share_out(cells: DataFrame, budget: float | None) -> tuple[DataFrame, float]:
    """Bring every marginal's goals to one total, no goal above what its value holds; also returns the total.

    What a value cannot fill goes to the others of its dimension, in proportion
    to their goals, which may fill some of those in turn.
    """
    for name in DIMENSIONS:
        value = Window.partitionBy(name)
        # A value's goal is spread over its cells, so that a sum over cells is one over values.
        part = F.col(f"goal_{name}") / F.count(F.lit(1)).over(value)
        cells = cells.withColumns({f"part_{name}": part, f"held_{name}": F.sum("room").over(value)})
    cells = materialize(cells)
    total = 1.0 if budget is None else min(float(budget), cells.agg(F.sum("room")).first()[0] or 0.0)
    scales = dict.fromkeys(DIMENSIONS, 0.0)
    while True:
        sums = []
        for name, scale in scales.items():
            filled = F.col(f"goal_{name}") * F.lit(scale) >= F.col(f"held_{name}")
            sums.append(F.sum(F.when(filled, F.col("room")).otherwise(0.0)).alias(f"filled_{name}"))
            sums.append(F.sum(F.when(filled, 0.0).otherwise(F.col(f"part_{name}"))).alias(f"open_{name}"))
        found, before = cells.agg(*sums).first(), scales
        scales = {
            name: (total - found[f"filled_{name}"]) / found[f"open_{name}"] if found[f"open_{name}"] else before[name]
            for name in DIMENSIONS
        }
        if all(scales[name] <= before[name] * (1 + 1e-9) for name in DIMENSIONS):
            break
    goals = {f"goal_{n}": F.least(F.col(f"goal_{n}") * F.lit(before[n]), F.col(f"held_{n}")) for n in DIMENSIONS}
    return cells.withColumns(goals).drop(*[f"{kind}_{name}" for kind in ("part", "held") for name in DIMENSIONS]), total


def mix(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    flatten: float = FLATTEN,
    seed: int = 42,
    budget: int | None = None,
) -> DataFrame:
    """`documents` (`doc_id`, `text`, `source`, `lang`, any more) with their part in the mixture.

    Added: `topic` and `n_tokens` as `measure` gives them, `probability` and
    `sampled`. Every row comes back; the mixture is those with `sampled`, about
    `budget` tokens, or all documents without one.
    """
    return draw(measure(documents), targets, flatten, seed, budget)


def draw(
    counted: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    flatten: float = FLATTEN,
    seed: int = 42,
    budget: int | None = None,
    share: float | None = None,
) -> DataFrame:
    """`mix` for documents that `measure` has counted; reads them twice and needs no text.

    The budget may be stated as a `share` of the corpus's tokens instead.
    """
    cells, held, small = _count_cells(counted)
    if budget is None:
        budget = (1.0 if share is None else share) * held
    return (
        _with_ratio(counted, rake(cells, targets, flatten, budget=budget), small)
        .withColumn("probability", F.coalesce(F.when(F.col("__ratio") > WHOLE, 1.0).otherwise(F.col("__ratio")), F.lit(0.0)))
        .withColumn("sampled", _chance(counted, seed) < F.col("probability"))
        .drop("__ratio", NAMELESS)
    )


def top_up(documents: DataFrame, flatten: float = FLATTEN, seed: int = 42, repeats: int = REPEATS) -> DataFrame:
    """`documents`, every one at least once, those of rarer sources, languages and topics up to `repeats` times.

    The mixture is as large as it must be for the most common value of each
    dimension to meet its flattened share without losing a document.
    """
    counted = measure(documents)
    cells, held, small = _count_cells(counted)
    sizes = [float(held)]
    for name in DIMENSIONS:
        value = Window.partitionBy(name)
        own = F.sum("tokens").over(value).cast("double")
        goal = F.pow(own, F.lit(flatten))
        # A value's goal is spread over its cells, so that a sum over cells is one over values.
        sized = cells.select((goal / F.count(F.lit(1)).over(value)).alias("part"), (own / goal).alias("lack"))
        sizes.append(sized.agg(F.sum("part") * F.max("lack")).first()[0] or 0.0)
    # A cell has room for all its documents' repeats; the targets only depend on how the cells compare.
    room = cells.withColumn("tokens", F.col("tokens") * repeats)
    raked = rake(room, flatten=flatten, budget=max(sizes)).withColumn("tokens", F.col("tokens") / repeats)
    times = F.greatest(F.lit(1.0), F.col("__ratio"))
    # The part of a repeat that is left over falls to as large a part of the documents.
    copies = F.floor(times) + (_chance(counted, seed) < times - F.floor(times)).cast("int")
    return (
        _with_ratio(counted, raked, small)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
        .select(*documents.columns)
    )


def _count_cells(counted: DataFrame) -> tuple[DataFrame, int, bool]:
    """Tokens of each combination of the dimensions, tokens of all, and whether the cells are few: then they share a partition."""
    cells = materialize(counted.groupBy(*DIMENSIONS).agg(F.sum(F.greatest("n_tokens", F.lit(1))).alias("tokens")))
    n_cells, held = cells.agg(F.count(F.lit(1)), F.sum("tokens")).first()
    small = n_cells <= SMALL_CELLS
    return cells.coalesce(1) if small else cells, held or 0, small


def _with_ratio(counted: DataFrame, raked: DataFrame, small: bool) -> DataFrame:
    """`counted` with `__ratio`, the weight of each document's cell over the cell's tokens."""
    weighted = raked.select(
        *[F.col(name).alias(f"__{name}") for name in DIMENSIONS], (F.col("weight") / F.col("tokens")).alias("__ratio")
    )
    same_cell = reduce(and_, [F.col(name).eqNullSafe(F.col(f"__{name}")) for name in DIMENSIONS])
    joined = counted.join(F.broadcast(weighted) if small else weighted, same_cell, "left")
    return joined.drop(*[f"__{name}" for name in DIMENSIONS])


def _chance(counted: DataFrame, seed: int) -> Column:
    """A number from 0 to 1 that depends on the document alone."""
    of = [name for name in ("doc_id", NAMELESS) if name in counted.columns]
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) / F.lit(float(1 << 53))
