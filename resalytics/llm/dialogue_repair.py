"""Repair chat conversations with the cheapest edits: drop, relabel or insert turns until roles alternate.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Blank turns and repeats of an earlier turn must
go; a turn that breaks off before its end may stay at a price.

What a conversation costs depends only on the role and fault of each turn, so
each is written as a signature of one character per turn. Many conversations
share signatures, and many signatures share endings. The different signatures
are sorted from their last character on and walked in that order, which is a
walk through the automaton that has one node per distinct ending. A node gives,
for each state of the grammar, the cost to the end and the first edit of the
best way there; the rest of that way is the next node's. Both are worked out
once per node and serve every conversation that ends like this.

Turns are sorted within their conversation by Spark (on disk where memory runs
out) and read as a stream, so a task holds one byte per turn of the
conversation at hand and never its texts. Only a conversation's own order
keeps its turns in one task; looking for repeats spreads them by content, and
nothing is done twice for signatures that come often.

Defined results: a NULL role or text counts as one space; turns without a
number come first; turns of equal number are ordered by role and text; rows
with a NULL `conv_id` are one conversation; an empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resalytics.llm.streams import batches_of, rows_of
from resalytics.llm.text import digest, small_text_batches, strip_ascii

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: A turn's character, by fault and by role initial (system, user, assistant, any other).
SOUND, CUT, BLANK, REPEATED = "suao", "SUAO", "1234", "5678"
DELETED = "x"
ROLES = str.maketrans(CUT + BLANK + REPEATED, SOUND * 3)
SIGNED = str.maketrans(BLANK + REPEATED, DELETED * 8)
ORDER = ("turn", "role", "key", "nth")
#: States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
#: The state after a turn that a user or an assistant is given to take, and that turn's role.
FORWARD = (USER, USER, ASSISTANT, USER)
ROLE_INTO = {USER: "user", ASSISTANT: "assistant"}
NEXT = {(START, "s"): SYSTEM} | {(state, "a" if state == USER else "u"): FORWARD[state] for state in range(4)}
#: Characters of a reversed signature that decide which task walks it.
DEALT_BY = 200


class Node(NamedTuple):
    """One ending of signatures: what each grammar state costs from here, and the first edit of its best way."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _with_inserts(best: list[tuple[int, str]]) -> Node:
    for _ in best:
        best = [min(way, (INSERT + best[FORWARD[state]][0], "I")) for state, way in enumerate(best)]
    return Node(*zip(*best))


#: Behind the last turn; a state that may not end here has to insert turns first.
END = _with_inserts([(0, "") if state in FINAL else (1 << 20, "") for state in range(4)])


@lru_cache(maxsize=100_000)
def _before(costs: tuple[int, ...], turn: str) -> Node:
    ways = []
    for state in range(4):
        options = [(DELETE + costs[state], "D")]
        if turn != DELETED:
            fault = CUT_OFF if turn.isupper() else 0
            options.append((REROLE + fault + costs[FORWARD[state]], "R"))
            if (state, turn.lower()) in NEXT:
                options.append((KEEP + fault + costs[NEXT[state, turn.lower()]], "K"))
        ways.append(min(options))
    return _with_inserts(ways)


class Endings:
    """The nodes on the way from the end of the last signature to its start; the next one reuses what it shares."""

    def __init__(self) -> None:
        self.reversed, self.nodes, self.base = "", [END], [0]

    def cheapest(self, backwards: str) -> tuple[int, str]:
        """Cost and edits of a signature given from its last turn to its first."""
        shared = len(commonprefix([self.reversed, backwards]))
        del self.nodes[shared + 1 :], self.base[shared + 1 :]
        for turn in backwards[shared:]:
            node = _before(self.nodes[-1].costs, turn)
            # Costs are kept relative to the node's least one: few different nodes then exist.
            least = min(node.costs)
            self.nodes.append(Node(tuple(cost - least for cost in node.costs), node.edits))
            self.base.append(self.base[-1] + least)
        self.reversed = backwards

        edits, state, left = [], START, len(backwards)
        while edit := self.nodes[left].edits[state]:
            edits.append(edit)
            if edit == "K":
                state = NEXT[state, backwards[left - 1].lower()]
            elif edit != "D":
                state = FORWARD[state]
            left -= edit != "I"
        return self.base[-1] + self.nodes[-1].costs[START], "".join(edits)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn with its character, and what puts the turns of a conversation in order."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    earlier = Window.partitionBy("conv_id", "role", "key").orderBy("turn")
    characters = (
        F.when(F.col("end") == "", BLANK)
        .when(F.col("nth") > 1, REPEATED)
        .when(F.col("end").isin(".", "!", "?"), SOUND)
        .otherwise(CUT)
    )
    known = F.instr(F.lit(SOUND[:3]), F.substring("role", 1, 1))
    at = F.when((known == 0) | (F.col("role") == ""), len(SOUND)).otherwise(known)
    return (
        turns.select("conv_id", "turn", role.alias("role"), digest(text).alias("key"), F.right(strip_ascii(text), F.lit(1)).alias("end"))
        .withColumn("nth", F.row_number().over(earlier))
        .select("conv_id", "turn", "role", "key", "nth", F.substring(characters, at, F.lit(1)).alias("mark"))
    )


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (`conv_id`, `turn`, `role`, `text`): its signature and what is wrong with it.

    `gaps` counts the numbers missing between the first and the last turn;
    `blank`, `duplicate` and `truncated` the turns by their first fault;
    `illegal` the neighbouring turns whose roles may not follow each other.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(chain([first], batches)), itemgetter(0)):
                marks, lowest, highest, numbers = bytearray(), None, None, 0
                for _, turn, mark in rows:
                    marks += mark.encode()
                    if turn is not None and turn != highest:
                        lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
                faults = marks.decode()
                roles = faults.translate(ROLES)
                yield (
                    conv_id,
                    faults.translate(SIGNED),
                    highest - lowest + 1 - numbers if numbers else 0,
                    *(sum(map(faults.count, kind)) for kind in (BLANK, REPEATED, CUT)),
                    len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au"))),
                )

        if (first := next(batches, None)) is not None:
            counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), pa.int64())
            yield from batches_of(reports(), conv_id=first.schema.field(0).type, signature=pa.string(), **counts)

    in_order = _marked(turns).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    schema = StructType([turns.select("conv_id").schema[0]]).add("signature", "string")
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal"):
        schema = schema.add(name, "long")
    return in_order.select("conv_id", "turn", "mark").mapInArrow(read, schema)


def cheapest_edits(diagnosed: DataFrame) -> DataFrame:
    """`diagnosed` with `cost` and `edits`, one letter per edit: Keep, Rerole, Delete, Insert."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        ways = ((backwards[::-1], *endings.cheapest(backwards)) for (backwards,) in rows_of(batches))
        yield from batches_of(ways, signature=pa.string(), cost=pa.int64(), edits=pa.string())

    different = diagnosed.select(F.reverse("signature").alias("backwards")).distinct()
    ways = (
        different.repartitionByRange(F.substring("backwards", 1, DEALT_BY))
        .sortWithinPartitions("backwards")
        .mapInArrow(walk, "signature string, cost long, edits string")
    )
    return diagnosed.join(ways, "signature")


def repair(turns: DataFrame, edited: DataFrame) -> DataFrame:
    """The turns of `turns` after the edits that `cheapest_edits` found for their conversations.

    Returns `conv_id`, `position` (from 0), `turn` (NULL where inserted),
    `role` and `text`. The turns of a conversation come together and in order.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(chain([first], batches)), itemgetter(0)):
                # The row ahead of the turns holds the edits.
                state, position = START, 0
                for edit in next(rows)[-1]:
                    turn, role, text = (None, None, "") if edit == "I" else next(rows)[1:]
                    if edit == "D":
                        continue
                    state = NEXT[state, role[0]] if edit == "K" else FORWARD[state]
                    yield conv_id, position, turn, role if edit == "K" else ROLE_INTO[state], text
                    position += 1

        if (first := next(batches, None)) is not None:
            fields = first.schema
            yield from batches_of(
                repaired(), conv_id=fields.field(0).type, position=pa.int64(), turn=fields.field(1).type,
                role=pa.string(), text=pa.string(),
            )

    small_text_batches(turns.sparkSession)
    rows = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    ahead = edited.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).alias("role"), F.col("edits").alias("text"))
    in_order = (
        rows.withColumns({"key": digest(F.col("text")), "nth": F.lit(1)})
        .unionByName(ahead.withColumns({"key": F.lit(None), "nth": F.lit(0)}))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "nth", "turn", "role", "key")
    )
    schema = StructType([turns.schema["conv_id"]]).add("position", "long")
    schema = schema.add("turn", turns.schema["turn"].dataType).add("role", "string").add("text", "string")
    return in_order.select("conv_id", "turn", "role", "text").mapInArrow(apply, schema)


def hash_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that `repair` returned: its turns as `role:text`, one per line."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(chain([first], batches)), itemgetter(0)):
                whole = sha256()
                for _, position, role, text in rows:
                    whole.update(("\n" * (position > 0) + f"{role}:{text}").encode())
                yield conv_id, whole.hexdigest()

        if (first := next(batches, None)) is not None:
            yield from batches_of(hashes(), conv_id=first.schema.field(0).type, sha256=pa.string())

    schema = StructType([repaired.schema["conv_id"]]).add("sha256", "string")
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(read, schema)
