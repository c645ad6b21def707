"""Cut a corpus into shards of nearly equal bytes that keep equal texts together.

The documents are ordered by a hash of their text. Documents whose hashes share
the leading 16 bits form one atomic group, so equal texts are never parted. The
smallest capacity with which the ordered groups fit into the shards is found by
binary search, each candidate checked by filling shards greedily, and the order
is cut there.

Only the groups' byte sums, at most 65,536 numbers whatever the size of the
corpus, reach the process that plans the cuts. A document's shard then follows
from its text alone, without a join.

Defined results: a NULL text has no bytes and the checksum of an empty one;
every document counts one byte more than its text, so empty ones are spread
too; a group larger than an even share gets a shard of its own size; with fewer
groups than shards some shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalytics.llm.text import whole_text
from resalytics.session import materialize

GROUP_BITS = 16
#: Slots are numbered within this many parts of a shard, so no shard is sorted in one task.
SLOT_PARTS = 1024


def _group(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int")


def fill_shards(upto: list[int], capacity: int, shards: int) -> list[int]:
    """Ends (group positions, exclusive) of the shards filled greedily, each with `capacity` at most.

    `upto` holds the running sums of the group sizes. Stops early when a group
    does not fit or the shards run out.
    """
    ends, start, done = [], 0, 0
    while start < len(upto) and len(ends) < shards:
        end = bisect_right(upto, done + capacity)
        if end == start:
            break
        ends.append(end)
        start, done = end, upto[end - 1]
    return ends


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of at most `shards` runs of consecutive groups whose largest sum is as small as can be.

    Filling every shard to that capacity would leave the last one short. So
    each cut goes to the even share's end where the capacity allows it, and no
    earlier than the rest still fits.
    """
    upto = list(accumulate(sizes))
    if not upto:
        return []
    total, n = upto[-1], len(upto)
    low, high = max(max(sizes), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if fill_shards(upto, middle, shards)[-1:] == [n]:
            high = middle
        else:
            low = middle + 1
    from_behind = fill_shards(list(accumulate(reversed(sizes))), low, shards)
    earliest = [n - end for end in reversed(from_behind)][1:] + [n]
    earliest = [0] * (shards - len(earliest)) + earliest
    ends = [0]
    for shard, least in enumerate(earliest, start=1):
        done = upto[ends[-1] - 1] if ends[-1] else 0
        even = bisect_right(upto, total * shard // shards)
        ends.append(max(least, min(even, bisect_right(upto, done + low)), ends[-1]))
    return ends[1:]


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document (`doc_id`, `text`).

    Returns `doc_id`, `size` (bytes plus one), `text_crc32`, `shard` (from 0)
    and `slot`, which numbers the documents of a shard from 0 without gaps.
    """
    text = whole_text()
    sized = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            _group(text).alias("group"),
        )
    )
    groups = sorted(sized.groupBy("group").agg(F.sum("size").alias("size")).collect())
    first_of_next = [
        groups[end].group if end < len(groups) else 1 << GROUP_BITS
        for end in minimax_cuts([g["size"] for g in groups], shards)[:-1]
    ]
    shard = F.size(F.filter(F.array(*map(F.lit, first_of_next)).cast("array<int>"), lambda cut: cut <= F.col("group")))

    placed = sized.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_PARTS))})
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part of a shard: a bounded table, so it is safe to broadcast.
    offsets = (
        placed.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("at", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("at")).alias("slot"))
    )
