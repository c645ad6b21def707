"""Remove every byte that lies in a passage found anywhere else in the corpus.

A passage is any string of `SPAN` bytes. Two equal ones begin two suffixes that
a suffix array puts side by side, so the question is which neighbours share
`SPAN` bytes. Sorting a suffix for every byte of the corpus would move each
byte many times. Instead a passage belongs to its anchor, the string of `GRAM`
bytes in it whose hash is least (the leftmost, if several). Equal passages have
equal anchors at equal places, so only passages of one anchor need sorting:

1. Neighbouring passages share an anchor for some fifty bytes, so a text is a
   short list of anchors, each with its surroundings. An anchor found once in
   the corpus ends there, which settles all unique text.
2. Anchors whose whole surroundings are equal are copies. They are merged,
   and need no further look if no other surroundings have their anchor.
3. For the rest, where copies begin, end or differ, the surroundings are
   fetched and their suffixes sorted, deep-shallow: quicksort by eight bytes at
   a time down to a shallow depth, then a blind trie for each group that still
   agrees. A blind trie branches on single bytes and compares a new suffix
   with one leaf only, however long the common prefix.

A task sorts the suffixes of a few thousand surroundings at a time. An anchor
with more different surroundings than `CROWDED` has its passages counted by
checksum instead, which spreads them over tasks. Counting anchors and merging
surroundings start inside each task, so a passage that a third of all
documents hold is one row per task.

Defined results: a NULL text is empty; texts shorter than `SPAN` bytes stay
whole; rows that repeat an id with the same text are copies of each other;
rows that repeat an id with different texts are different documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resalytics.llm.text import small_text_batches, whole_text
from resalytics.session import materialize

SPAN, GRAM = 200, 100
SHALLOW_WORDS = 2
CROWDED = 5000
#: Surroundings whose suffixes are sorted together, and bytes hashed at a time (to stay within the processor's cache).
SORTED_TOGETHER, SLICE = 2000, 1 << 17
#: The longest stretch of one text hashed at a time.
LONGEST = 1 << 22
PLACE = np.uint64((1 << 23) - 1)
GOLDEN = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of any substring from sums over prefixes, modulo 2^64."""

    codes = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            size = 2 * len(data) + 2
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
                for base in (GOLDEN, pow(GOLDEN, -1, 1 << 64))
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[first]) * self.down[first]


def anchors_in(data: np.ndarray, ends: np.ndarray, hashes: Hashes, span: int, gram: int) -> tuple[np.ndarray, ...]:
    """For texts laid end to end: text number, first passage, number of passages, anchor hash and surroundings' hash."""
    sums = hashes.prefixes(data)
    grams = _mixed((sums[gram:] - sums[:-gram]) * hashes.down[: len(data) - gram + 1])
    # The place in the lower bits makes the leftmost of equal hashes the least.
    least, width, size = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), span - gram + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    anchor = (least & PLACE).astype(np.int64)
    lengths = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), lengths)[: len(anchor)]
    first = np.flatnonzero(np.arange(span, len(anchor) + span) <= ends[text])
    anchor, text = anchor[first], text[first]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    starts, count = first[new], np.diff(np.r_[new, len(first)])
    shape = (count * span + anchor[new] - starts).astype(np.uint64)
    around = _mixed(hashes.between(sums, starts, starts + count - 1 + span) + shape * np.uint64(GOLDEN))
    return text[new], starts, count, grams[anchor[new]], around


def _slices(offsets: np.ndarray, span: int) -> Iterator[tuple[int, np.ndarray]]:
    """First text and byte bounds of the slices to hash: several short texts, or a stretch of a long one."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        bounds = offsets[first : last + 1]
        for start in range(int(bounds[0]), max(int(bounds[-1]) - span, int(bounds[0])) + 1, LONGEST):
            end = min(start + LONGEST + span - 1, int(bounds[-1]))
            yield first, np.r_[start, bounds[1:-1], end]
        first = last


def anchors_of(texts: pa.Array, span: int = SPAN, gram: int = GRAM) -> pa.Array:
    """The anchors of each text (binary, none NULL), as a list of structs `ANCHOR`."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, found = Hashes(), []
    for first, bounds in _slices(offsets, span):
        start = int(bounds[0])
        if bounds[-1] - start >= span:
            text, starts, *rest = anchors_in(data[start : bounds[-1]], bounds[1:] - start, hashes, span, gram)
            found.append((text + first, starts + start - offsets[text + first], *rest))
    if not found:
        found = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    text, starts, count, grams, around = map(np.concatenate, zip(*found))
    rows = pa.StructArray.from_arrays(
        [pa.array(starts.astype(np.int64)), pa.array(count.astype(np.int32)),
         pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))],
        ["start", "passages", "gram", "around"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), rows)


ANCHOR = "struct<start: long, passages: int, gram: long, around: long>"


def blind_trie_groups(data: bytes, suffixes: list[int], span: int) -> list[list[int]]:
    """The given suffixes in order of their first `span` bytes, those that agree in all of them in one list."""
    root: list = [suffixes[:1]]
    # A leaf is a list of equal suffixes in a one-item list; an inner node is (depth, children by the byte there).
    for suffix in suffixes[1:]:
        node = root[0]
        while type(node) is tuple:
            depth, children = node
            node = children.get(data[suffix + depth]) or next(iter(children.values()))
        mine, theirs = data[suffix : suffix + span], data[node[0] : node[0] + span]
        if mine == theirs:
            node.append(suffix)
            continue
        apart = int.from_bytes(mine) ^ int.from_bytes(theirs)
        common = span - (apart.bit_length() + 7) // 8
        # The new leaf branches off where the first difference is, above any deeper node.
        holder, key = root, 0
        while type(node := holder[key]) is tuple and node[0] < common:
            holder, key = node[1], data[suffix + node[0]]
        if type(node) is tuple and node[0] == common:
            node[1][mine[common]] = [suffix]
        else:
            holder[key] = (common, {theirs[common]: node, mine[common]: [suffix]})
    ordered, open_nodes = [], [root[0]]
    while open_nodes:
        node = open_nodes.pop()
        if type(node) is tuple:
            open_nodes += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            ordered.append(node)
    return ordered


def repeated_suffixes(data: bytes, suffixes: np.ndarray, span: int = SPAN) -> Iterator[list[int]]:
    """Groups of two or more suffixes that share their first `span` bytes, by deep-shallow sorting."""
    padded = data + bytes(8)
    words = np.ndarray(len(data), ">u8", padded, strides=(1,))
    group = np.zeros(len(suffixes), np.int64)
    for level in range(min(SHALLOW_WORDS, span // 8)):
        word = words[suffixes + 8 * level].astype(np.uint64)
        order = np.lexsort((word, group)) if level else np.argsort(word)
        suffixes, word, group = suffixes[order], word[order], group[order]
        if not len(suffixes):
            return
        new = np.r_[True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])]
        alone = new & np.r_[new[1:], True]
        suffixes, group = suffixes[~alone], np.cumsum(new)[~alone]
    bounds = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(group) else []
    listed = suffixes.tolist()
    for first, end in zip(bounds[:-1], bounds[1:]):
        yield from (equal for equal in blind_trie_groups(data, listed[first:end], span) if len(equal) > 1)


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by `key` in tables of at least `SORTED_TOGETHER` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SORTED_TOGETHER:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _sorted_passages(around: DataFrame, span: int) -> DataFrame:
    """Passages of `around` (`doc`, `start`, `passages`, `gram`, `copies`, `bytes`) found more than once, as `doc`, `first`, `end`."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "gram"):
            strings = table["bytes"].to_pylist()
            data = b"".join(strings)
            base = np.cumsum([0, *map(len, strings)])[:-1]
            passages = table["passages"].to_numpy()
            row = np.repeat(np.arange(len(table)), passages)
            within = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
            seen = np.zeros(len(data), bool)
            for equal in repeated_suffixes(data, base[row] + within, span):
                seen[equal] = True
            # Neighbouring repeated passages of one text leave as one stretch.
            hit = seen[base[row] + within]
            joined = hit & np.r_[False, hit[:-1] & (row[1:] == row[:-1])]
            first = np.flatnonzero(hit & ~joined)
            last = np.flatnonzero(hit & ~np.r_[joined[1:], False])
            of, start = row[first], table["start"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [table["doc"].combine_chunks().take(pa.array(of)), pa.array(start[of] + within[first]),
                 pa.array(start[of] + within[last] + span)],
                ["doc", "first", "end"],
            )

    schema = StructType([around.schema["doc"]]).add("first", "long").add("end", "long")
    return around.repartition("gram").sortWithinPartitions("gram").mapInArrow(sort, schema)


def _counted_passages(around: DataFrame, span: int) -> DataFrame:
    """The same as `_sorted_passages`, by counting checksums of single passages."""
    single = around.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("passages") - 1))).select(
        "doc", "copies", (F.col("start") + F.col("at")).alias("first"), F.md5(F.substring("bytes", F.col("at") + 1, F.lit(span))).alias("passage")
    )
    repeated = single.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1").select("passage")
    return single.join(repeated, "passage", "left_semi").select("doc", "first", (F.col("first") + span).alias("end"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, stretches = [], [], []
    for text, covered in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at, gone, count, end = [], 0, 0, 0, -1
        for span in sorted((span["first"], span["end"]) for span in covered or ()):
            if span[0] > end:
                parts.append(text[at : span[0]])
                count += 1
                gone += span[1] - span[0]
            elif span[1] > end:
                gone += span[1] - end
            end = at = max(end, span[1])
        kept.append(b"".join([*parts, text[at:]]))
        removed.append(gone)
        stretches.append(count)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())],
        ["kept", "n_removed", "n_spans"],
    )


def drop_repeated_passages(
    documents: DataFrame, span: int = SPAN, gram: int = GRAM, crowded: int = CROWDED
) -> DataFrame:
    """`documents` (`doc_id`, `text`, any more columns) with what is left of each text once repeated passages are gone.

    Added, or replacing columns of that name: `kept` (binary, as a cut may
    part a character), `n_bytes`, `n_removed` and `n_spans`, the number of
    separate stretches removed.
    """
    small_text_batches(documents.sparkSession)

    @F.arrow_udf(f"array<{ANCHOR}>")
    def anchored(texts: pa.Array) -> pa.Array:
        return anchors_of(texts, span, gram)

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _cut(texts, spans)

    def with_doc(*columns: str | Column) -> DataFrame:
        doc = F.struct(F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("text"))
        return documents.select(doc.alias("doc"), whole_text().cast("binary").alias("bytes"), *columns)

    anchors = with_doc().select("doc", F.explode(anchored("bytes")).alias("at")).select("doc", "at.*")
    # Written, so that both sides of the join are dealt anew and the rows of a very common anchor can be split.
    often = materialize(anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"))
    repeated = materialize(anchors.join(often.hint("shuffle_hash"), "gram", "left_semi"))

    kinds = materialize(
        repeated.groupBy("gram", "around").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start", "passages")).alias("of")
        )
    )
    copied = repeated.join(kinds.where("copies > 1").select("gram", "around").hint("shuffle_hash"), ["gram", "around"], "left_semi")
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unsettled = (
        kinds.join(several, "gram")
        .groupBy(F.col("of.doc").alias("doc"))
        .agg(F.collect_list(F.struct("of.start", "of.passages", "gram", "copies", "kinds")).alias("wanted"))
    )
    # Rows that repeat an id and text fetch the same surroundings again; those are counted as copies already.
    around = materialize(
        with_doc()
        .join(unsettled.hint("shuffle_hash"), "doc")
        .select("doc", "bytes", F.explode("wanted").alias("want"))
        .select("doc", "want.*", F.substring("bytes", (F.col("want.start") + 1).cast("int"), F.col("want.passages") + span - 1).alias("bytes"))
    )
    spans = (
        copied.select("doc", F.col("start").alias("first"), (F.col("start") + F.col("passages") - 1 + span).alias("end"))
        .unionByName(_sorted_passages(around.where(F.col("kinds") <= crowded), span))
        .unionByName(_counted_passages(around.where(F.col("kinds") > crowded), span))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    )
    others = [name for name in documents.columns if name not in ("kept", "n_bytes", "n_removed", "n_spans")]
    return (
        with_doc(F.struct(*others).alias("row"))
        .join(spans.hint("shuffle_hash"), "doc", "left")
        .select("row.*", F.octet_length("bytes").cast("long").alias("n_bytes"), cut("bytes", "spans").alias("left"))
        .select(*others, "n_bytes", "left.*")
    )
