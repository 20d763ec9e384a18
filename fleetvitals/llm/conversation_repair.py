"""Conversations repaired with as few edits as possible, each with an audit of what was done.

A conversation should be one system turn at most, then turns of user and assistant in pairs. Turns may be kept,
given another role, deleted or inserted, at a cost. A dynamic program finds the least cost from every place in a
conversation and every state there; the edits that keep to it are the arcs of a graph. Of all cheapest repairs
the one whose audit, the initials of its edits, comes first in ASCII is taken. No two arcs of a node share
an initial, so an audit's beginning leads to one node, and prefix doubling ranks all nodes at once: by the first
initial, then by the first two, four, eight, following pointers twice as far each time. The pointers also mark
the nodes on each path, and conversations of equal rank share their audit.

Turns are sorted over all tasks in even parts, without their texts. A conversation may run through many parts:
each reports what it costs to cross it from state to state, and a few numbers per part join them. Only the
digest of a repaired conversation, one chain over all its texts by nature, is left to one task, which streams them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.llm.text import checkpointed, record_batch

DELETE, INSERT, REROLE, TRUNCATED_TURN = 2, 5, 1, 5
SPACE = " \t\n\v\f\r"

#: States: nothing yet, then the role of the last turn. Roles have the number of the state they lead to.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that continues each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Costs at the end of a conversation: an open one needs more turns inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
SOUND, BLANK, DUPLICATE, TRUNCATED, END = range(5)
AUDIT = "DIKR"
UNREACHED = 1 << 60


@dataclass
class Crossing:
    """What the other parts know about a conversation's stretch in one part."""

    costs: tuple[int, ...] = AT_END
    ends_here: bool = True
    entry: int = START
    previous_role: int = -1


@dataclass
class Part:
    """Turns of one part in order, by stretches of one conversation, with a place before each turn and one at each
    stretch's end."""

    starts: np.ndarray
    roles: np.ndarray
    faults: np.ndarray
    crossings: list[Crossing]
    costs: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        costs, stop = [], len(self.roles)
        roles, faults = self.roles.tolist(), self.faults.tolist()
        for start, crossing in zip(self.starts[::-1].tolist(), self.crossings[::-1], strict=True):
            after = crossing.costs
            costs.append(after)
            for turn in range(stop - 1, start - 1, -1):
                after = _costs_before(roles[turn], faults[turn], after)
                costs.append(after)
            stop = start
        self.costs = np.array(costs[::-1], np.int64).reshape(-1, 4)
        self.first_places = self.starts + np.arange(len(self.starts))

    def arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """The first initial of each node's least audit, 0 at the end, and the node that its edit leads to."""
        places, states = np.arange(len(self.costs))[:, None], np.arange(4)
        end_places = np.append(self.first_places[1:], len(places)) - 1
        turns = np.delete(np.arange(len(places)), end_places)
        roles, faults = np.zeros((len(places), 1), int), np.full((len(places), 1), END)
        roles[turns, 0], faults[turns, 0] = self.roles, self.faults
        costs, after = self.costs, np.append(self.costs[1:], [AT_END], axis=0)
        extra = np.where(faults == TRUNCATED, TRUNCATED_TURN, 0)
        usable = (faults == SOUND) | (faults == TRUNCATED)
        fits = (roles == NEXT) | ((roles == SYSTEM) & (states == START))
        open_end = np.zeros((len(places), 1), bool)
        open_end[end_places, 0] = [not crossing.ends_here for crossing in self.crossings]
        initials, targets = np.zeros(costs.shape, np.int64), places * 4 + states
        # The least initial is set last.
        for initial, cheapest, target in (
            (4, usable & (costs == REROLE + extra + after[:, NEXT]), (places + 1) * 4 + NEXT),
            (3, usable & fits & (costs == extra + np.take_along_axis(after, roles, 1)), (places + 1) * 4 + roles),
            (2, ~open_end & (costs == INSERT + costs[:, NEXT]), places * 4 + NEXT),
            (1, (faults != END) & (costs == DELETE + after), (places + 1) * 4 + states),
        ):
            initials[cheapest] = initial
            targets[cheapest] = np.broadcast_to(target, costs.shape)[cheapest]
        return initials.ravel(), targets.ravel()


def _costs_before(role: int, fault: int, after: tuple[int, ...]) -> tuple[int, ...]:
    start, system, user, assistant = (cost + DELETE for cost in after)
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_TURN if fault == TRUNCATED else 0
        as_user = after[USER] + extra + (role != USER)
        start, system, assistant = min(start, as_user), min(system, as_user), min(assistant, as_user)
        user = min(user, after[ASSISTANT] + extra + (role != ASSISTANT))
        if role == SYSTEM:
            start = min(start, after[SYSTEM] + extra)
    user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
    return min(start, user + INSERT), min(system, user + INSERT), user, assistant


def rank_audits(initials: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each node's rank by its whole audit, and where 1, 2, 4, ... edits lead from it."""
    ranks, jumps = initials, [targets]
    while True:
        ranks = np.unique(ranks * (ranks.max(initial=0) + 1) + ranks[jumps[-1]], return_inverse=True)[1]
        further = jumps[-1][jumps[-1]]
        if np.array_equal(further, jumps[-1]):
            return ranks, jumps
        jumps.append(further)


def _nodes_on_paths(starts: np.ndarray, jumps: list[np.ndarray]) -> np.ndarray:
    for jump in reversed(jumps):
        starts = np.unique(np.concatenate([starts, jump[starts]]))
    return starts


def _stretches(batches: Iterator[pa.RecordBatch], crossings: dict) -> Iterator[tuple[int, pa.Table, list, Part]]:
    """A task's whole part: its number, columns, conversations and their stretches."""
    filled = [batch for batch in batches if batch.num_rows]
    if filled:
        table = pa.Table.from_batches(filled)
        number = table["part"][0].as_py()
        changes = pc.not_equal(table["conv"].slice(1), table["conv"].slice(0, table.num_rows - 1))
        starts = np.append(0, np.flatnonzero(changes.to_numpy()) + 1)
        conversations = table["conv"].take(pa.array(starts)).to_pylist()
        known = [crossings.get((conversation, number), Crossing()) for conversation in conversations]
        yield number, table, conversations, Part(starts, table["role"].to_numpy(), table["fault"].to_numpy(), known)


def _map_parts(ordered: DataFrame, columns: str, crossings: dict, rows: Callable) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches, crossings):
            yield record_batch(schema, rows(*stretch))

    return ordered.mapInArrow(run, columns)


def _crossing_costs(number: int, table: pa.Table, conversations: list, part: Part) -> list:
    """The cost of crossing each stretch from each state to each."""
    tables = []
    for state in range(4):
        costs = tuple(0 if other == state else UNREACHED for other in range(4))
        reaching = Part(part.starts, part.roles, part.faults, [Crossing(costs)] * len(part.starts))
        tables.append(reaching.costs[part.first_places])
    last = part.roles[np.append(part.starts[1:], len(part.roles)) - 1]
    return [conversations, [number] * len(conversations), np.stack(tables, 2).reshape(-1, 16).tolist(), last]


def _exits(number: int, table: pa.Table, conversations: list, part: Part) -> list:
    """The state in which each stretch ends for each state in which it begins."""
    jumps = rank_audits(*part.arcs())[1]
    exits = jumps[-1][part.first_places[:, None] * 4 + np.arange(4)] % 4
    return [conversations, [number] * len(conversations), exits.tolist()]


def _audits(number: int, table: pa.Table, conversations: list, part: Part) -> list:
    initials, targets = part.arcs()
    ranks, jumps = rank_audits(initials, targets)
    starts = part.first_places * 4 + [crossing.entry for crossing in part.crossings]
    # One conversation of each rank stands for all that are edited alike.
    different, first, like = np.unique(ranks[starts], return_index=True, return_inverse=True)
    path = _path(starts[first], initials, jumps, part)
    letters = np.frombuffer(b" " + AUDIT.encode(), np.uint8)[initials[path]]
    order = np.argsort(starts[first])
    cuts = np.searchsorted(path // 4, part.first_places[first][order])
    audits = [""] * len(different)
    for at, (begin, end) in zip(order, pairwise([*cuts, len(path)]), strict=True):
        audits[at] = letters[begin:end].tobytes().decode()
    before = np.append(-1, part.roles[:-1])
    before[part.starts] = [crossing.previous_role for crossing in part.crossings]
    legal = (before < 0) | (before > START) & (part.roles == NEXT[before])
    marks = [part.faults == fault for fault in (BLANK, DUPLICATE, TRUNCATED)] + [~legal]
    total = [cost if crossing.previous_role < 0 else 0 for cost, crossing in zip(part.costs.ravel()[starts].tolist(), part.crossings)]
    counts = [np.add.reduceat(mark.astype(int), part.starts) for mark in marks]
    return [conversations, [number] * len(conversations), [audits[at] for at in like], *counts, total]


def _path(starts: np.ndarray, initials: np.ndarray, jumps: list[np.ndarray], part: Part) -> np.ndarray:
    """The nodes on the paths from ``starts`` in order; where turns are inserted, costs fall along the path."""
    path = _nodes_on_paths(starts, jumps)
    path = path[initials[path] > 0]
    return path[np.lexsort((-part.costs.ravel()[path], path // 4))]


def _repaired_turns(number: int, table: pa.Table, conversations: list, part: Part) -> list:
    """Every turn that is left or inserted: its place, its text's key and its new role, if any."""
    initials, targets = part.arcs()
    jumps = rank_audits(initials, targets)[1]
    path = _path(part.first_places * 4 + [crossing.entry for crossing in part.crossings], initials, jumps, part)
    order = np.flatnonzero(initials[path] > 1)
    path = path[order]
    stretch = np.searchsorted(part.first_places, path // 4, "right") - 1
    inserted, kept = initials[path] == 2, initials[path] == 3
    turns = pa.array(path // 4 - stretch, mask=inserted)
    names = np.array([None, None, "user", "assistant"], object)[targets[path] % 4]
    names[kept] = None
    owners = pa.array(conversations).take(pa.array(stretch))
    return [owners, [number] * len(path), order, table["key"].combine_chunks().take(turns), names]


def _joined(ordered: DataFrame) -> dict:
    """For each stretch of a conversation that runs through several parts, what it needs to know of the others."""
    # Parts are sorted, so only a part's first and last conversation can go on in another. All that comes to the
    # driver is a few numbers per part.
    edges = ordered.groupBy("part").agg(F.min("conv").alias("first"), F.max("conv").alias("last")).orderBy("part").collect()
    running = {after["first"] for before, after in pairwise(edges) if before["last"] == after["first"]}
    if not running:
        return {}
    kind = ordered.schema["conv"].dataType.simpleString()
    spread = ordered.where(F.col("conv").isin(list(running)))
    costs = _map_parts(spread, f"conv {kind}, part int, costs array<bigint>, last int", {}, _crossing_costs)
    stretches: dict = {}
    for row in costs.orderBy("part").collect():
        stretches.setdefault(row["conv"], []).append(row)
    crossings = {}
    for conversation, rows in stretches.items():
        after = AT_END
        for row in reversed(rows):
            crossings[conversation, row["part"]] = Crossing(after, row is rows[-1])
            table = np.array(row["costs"]).reshape(4, 4)
            after = tuple((table + after).min(axis=1).tolist())
    exits = _map_parts(spread, f"conv {kind}, part int, exits array<int>", crossings, _exits)
    exits = {(row["conv"], row["part"]): row["exits"] for row in exits.collect()}
    for conversation, rows in stretches.items():
        for before, after in pairwise(rows):
            entry = exits[conversation, before["part"]][crossings[conversation, before["part"]].entry]
            crossing = crossings[conversation, after["part"]]
            crossing.entry, crossing.previous_role = entry, before["last"]
    return crossings


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's sorted turns, text by text. Copies of a turn at one place count once."""
    conversation, place, digest, schema = None, None, None, None
    for batch in batches:
        schema = pa.schema([batch.schema.field(0), pa.field("repaired_sha256", pa.string())])
        done = []
        for owner, part, turn, role, text in zip(*batch.columns, strict=True):
            owner, here = owner.as_py(), (part.as_py(), turn.as_py())
            if owner != conversation:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, place, digest = owner, None, hashlib.sha256()
            if here != place:
                digest.update(f"{chr(10) if place else ''}{role.as_py()}:{text.as_py()}".encode())
                place = here
        yield record_batch(schema, list(zip(*done, strict=True)) if done else [[], []])
    if digest:
        yield record_batch(schema, [[conversation], [digest.hexdigest()]])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``), and of ``conversations`` if given.

    ``gaps`` are numbers missing between the first and last turn; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``illegal`` neighbours whose roles don't follow each other. ``cost`` is that of the cheapest repair,
    ``audit`` its edits (Delete, Insert, Keep, Rerole) and ``repaired_sha256`` the digest of its lines ``role:text``.

    Missing roles and texts count as one space. Turns without a number come first; turns of one number are in no
    order of their own, so their contents' digest decides. Turns without a ``conv_id`` belong to no
    conversation. A conversation without turns has no faults, an empty audit and the digest of no text.
    """
    if conversations is None:
        conversations = turns
    conversations = conversations.select(F.col("conv_id").alias("conv")).where("conv is not null").distinct()
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    )
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    said = said.withColumn("key", key)
    text = F.rtrim("text", F.lit(SPACE))
    occurrence = F.row_number().over(Window.partitionBy("conv", "key").orderBy("turn"))
    faults = said.select(
        "conv", "turn", "key",
        F.coalesce(F.element_at(F.create_map(*map(F.lit, ("s", SYSTEM, "u", USER, "a", ASSISTANT))), F.left("role", F.lit(1))), F.lit(0)).alias("role"),
        F.when(text == "", BLANK).when(~F.right(text, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    ).withColumn("nth", occurrence)
    duplicate = (F.col("nth") > 1) & (F.col("fault") != BLANK)
    order = ["conv", "turn", "key", "nth"]
    ordered = faults.withColumn("fault", F.when(duplicate, DUPLICATE).otherwise(F.col("fault")))
    ordered = checkpointed(ordered.repartitionByRange(*order).sortWithinPartitions(*order))
    ordered = ordered.withColumn("part", F.spark_partition_id())

    crossings = _joined(ordered)
    kind = ordered.schema["conv"].dataType.simpleString()
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    audits = _map_parts(ordered, f"conv {kind}, part int, audit string, {', '.join(f'{name} bigint' for name in counts)}", crossings, _audits)
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda piece: piece["audit"])
    audits = audits.groupBy("conv").agg(*(F.sum(name).alias(name) for name in counts), F.array_join(pieces, "").alias("audit"))
    numbers = ordered.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("bigint").alias("gaps"))

    left = _map_parts(ordered, f"conv {kind}, part int, place bigint, key binary, new_role string", crossings, _repaired_turns)
    texts = left.where("key is not null").join(said.drop("turn"), ["conv", "key"])
    texts = texts.select("conv", "part", "place", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = left.where("key is null").select("conv", "part", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    lines = texts.union(inserted).repartition("conv").sortWithinPartitions("conv", "part", "place")
    digests = lines.mapInArrow(_digests, f"conv {kind}, repaired_sha256 string")

    repaired = conversations.join(audits, "conv", "left").join(gaps, "conv", "left").join(digests, "conv", "left")
    return repaired.select(
        F.col("conv").alias("conv_id"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", *counts)),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
