"""Documents packed into as few sequences of a fixed length as possible.

Texts become token ids; longer documents are cut into whole sequences and one shorter first piece. A packing
depends only on how many pieces there are of each length, never on which, so it is planned from that count,
whose size is the sequence length whatever the number of documents:

1. Large lengths are dealt into groups of equal cardinality and rounded up to the longest of their group.
2. The few remaining lengths are packed by a linear program over configurations, the ways to fill one
   sequence. Its columns are found as they are needed, each by a knapsack over the current prices.
3. The true lengths take the places of the rounded ones, which leaves some room.
4. Large lengths that the whole-numbered solution missed and all small ones go, longest first, wherever they
   fit best.

Spark then numbers the pieces of each length in blocks, and each number has its place in the plan.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed, map_texts, record_batch

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Lengths above this part of a sequence are large.
SMALL_PART = 1 / 8
LENGTH_GROUPS = 192
#: The program over configurations may need this part more sequences than its optimum.
GAP = 0.001
MOST_PRICINGS = 100
#: Pieces of one length that a single task numbers.
BLOCK_PIECES = 50_000

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are encoded in pieces of about this many characters, which bounds memory.
ENCODED_CHARS = 1_000_000
#: A space that always begins a token, so that a text can be cut in front of it.
TOKEN_START = re.compile(r"(?<=[a-zA-Z]) (?=[a-zA-Z])")

#: Sequences alike: how many, and the lengths that each holds, with how often.
Run = tuple[int, tuple[tuple[int, int], ...]]


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file, whose ids rank its merges. The path may name variables."""
    with open(os.path.expandvars(path), encoding="utf-8") as file:
        stored = json.load(file)
    # Such files write printable bytes as themselves and number the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in printable}
    letters |= {chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    vocabulary = {text: number for text, number in stored["model"]["vocab"].items() if text not in special}
    ranks = {bytes(letters[letter] for letter in text): number for text, number in vocabulary.items()}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    """The ids of a text, part by part."""
    start = 0
    while start < len(text):
        cut = TOKEN_START.search(text, start + ENCODED_CHARS)
        stop = cut.start() if cut else len(text)
        yield np.array(encoding.encode(text[start:stop], allowed_special="all"), "<u4")
        start = stop


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32`` for every piece of every document.

    A document is its text's ids and ``end``. ``tokenizer`` is a file on every executor, in whose path
    environment variables are replaced there.
    """

    def cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([*token_ids(encoding, text.as_py() or ""), np.array([end], "<u4")])
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (begin, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((key, piece, begin, stop - begin, zlib.crc32(ids[begin:stop].tobytes())))
            yield record_batch(schema, list(zip(*rows, strict=True)) if rows else [[]] * 5)

    return map_texts(docs, cut, "id {id}, piece int, start bigint, length bigint, ids_crc32 bigint", id_col, text_col)


def rounded_groups(counts: dict[int, int], groups: int) -> dict[int, list[tuple[int, int]]]:
    """Lengths in ``groups`` groups of equal cardinality: the longest length of each, by which all its
    members count, with the members' lengths and numbers. Groups with the same longest length are one."""
    total, dealt, members = sum(counts.values()), 0, {}
    longest = None
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            group_end = -(-total * (dealt * groups // total + 1) // groups)
            if dealt == -(-total * (dealt * groups // total) // groups) or longest is None:
                longest = length
            taken = min(left, group_end - dealt)
            members.setdefault(longest, []).append((length, taken))
            dealt += taken
            left -= taken
    return members


def _priced_configurations(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Iterator[np.ndarray]:
    """For each length the dearest way to fill a sequence that holds it, dearest first, if it costs more than one."""
    best, choices = np.zeros(capacity + 1), []
    room_left = np.arange(capacity + 1) - lengths[:, None]
    for _ in range(capacity // lengths.min() - 1):
        worth = np.where(room_left >= 0, best[room_left] + prices[:, None], -1)
        choice = worth.argmax(axis=0)
        better = worth.max(axis=0)
        choices.append(np.where(better > best, choice, -1))
        best = np.maximum(best, better)
    values = prices + best[capacity - lengths]
    for at in np.argsort(-values):
        if values[at] <= 1 + GAP:
            return
        counts, room = np.zeros(len(lengths)), capacity - lengths[at]
        counts[at] = 1
        for choice in reversed(choices):
            if choice[room] >= 0:
                counts[choice[room]] += 1
                room -= lengths[choice[room]]
        yield counts


def configurations(lengths: list[int], demand: list[int], capacity: int) -> list[tuple[int, np.ndarray]]:
    """How many sequences to fill in which way, by column generation, rounded down to whole sequences."""
    sizes, wanted = np.array(lengths), np.array(demand, float)
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(MOST_PRICINGS):
        inverse = np.linalg.inv(columns)
        changed = False
        for column in _priced_configurations(sizes, inverse.sum(axis=0), capacity):
            if column @ inverse.sum(axis=0) <= 1 + GAP:
                continue
            change = inverse @ column
            ratios = np.full(len(sizes), np.inf)
            np.divide(np.maximum(inverse @ wanted, 0), change, out=ratios, where=change > 1e-9)
            out = ratios.argmin()
            columns[:, out] = column
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            changed = True
        if not changed:
            break
    whole, left = [], np.array(demand)
    for amount, column in zip(np.linalg.solve(columns, wanted), columns.T.astype(int), strict=True):
        held = column > 0
        amount = min(int(amount + 1e-6), *(left[held] // column[held]).tolist())
        if amount > 0:
            whole.append((amount, column))
            left -= amount * column
    return whole


def _take(lengths: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Move ``n`` pieces from the end of ``lengths`` to a list of their own."""
    taken = []
    while n:
        length, there = lengths.pop()
        used = min(n, there)
        taken.append((length, used))
        if there > used:
            lengths.append((length, there - used))
        n -= used
    return taken


def _substituted(amount: int, slots: list[list[tuple[int, int]]]) -> Iterator[Run]:
    """Sequences whose slots hold true lengths of the slot's group; those that come out alike are one run."""
    filled = [_take(lengths, amount) for lengths in slots]
    while amount:
        alike = min(lengths[-1][1] for lengths in filled)
        yield alike, tuple((length, 1) for lengths in filled for length, _ in _take(lengths, alike))
        amount -= alike


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = LENGTH_GROUPS) -> list[Run]:
    """Sequences that hold ``counts[length]`` pieces of every length."""
    runs: list[Run] = [(counts[capacity], ((capacity, 1),))] if counts.get(capacity) else []
    large = {length: n for length, n in counts.items() if SMALL_PART * capacity < length < capacity and n}
    rest = {length: n for length, n in counts.items() if length <= SMALL_PART * capacity and n}
    open_runs: dict[int, list[Run]] = {}
    if large:
        members = {group: lengths[::-1] for group, lengths in rounded_groups(large, groups).items()}
        demand = [sum(n for _, n in lengths) for lengths in members.values()]
        for amount, column in configurations(list(members), demand, capacity):
            slots = [lengths for lengths, n in zip(members.values(), column.tolist(), strict=True) for _ in range(n)]
            for run in _substituted(amount, slots):
                open_runs.setdefault(_room(run, capacity), []).append(run)
        for lengths in members.values():
            for length, n in lengths:
                rest[length] = rest.get(length, 0) + n
    return runs + _fit_best(rest, open_runs, capacity)


def _room(run: Run, capacity: int) -> int:
    return capacity - sum(length * n for length, n in run[1])


def _fit_best(counts: dict[int, int], open_runs: dict[int, list[Run]], capacity: int) -> list[Run]:
    """Add the lengths to the sequences, longest first, each where it leaves the least room."""
    rooms = sorted(open_runs)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                room, (sequences, held) = capacity, (-(-left // each), ())
            else:
                room = rooms[at]
                sequences, held = open_runs[room].pop()
                each = room // length
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            filled, over = min(sequences, left // each), 0
            if filled < sequences:
                over = left % each
            parts = [(filled, each), (1 if over else 0, over), (sequences - filled - bool(over), 0)]
            for amount, n in parts:
                if amount:
                    run = (amount, (*held, (length, n)) if n else held)
                    now = room - n * length
                    if now not in open_runs:
                        bisect.insort(rooms, now)
                    open_runs.setdefault(now, []).append(run)
            left -= filled * each + over
    return [run for same in open_runs.values() for run in same]


def _places(runs: list[Run]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each length the numbers of its pieces, from and to, with the first sequence that they go to, how many
    go to each sequence, and the place of the first."""
    numbered: dict[int, int] = {}
    sequence = 0
    for amount, held in runs:
        place = 0
        for length, each in held:
            first = numbered.get(length, 0)
            numbered[length] = first + amount * each
            yield length, first, first + amount * each, sequence, each, place
            place += length * each
        sequence += amount


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset``.

    Only documents of more than ``capacity`` tokens are cut. A sequence's pieces follow each other without gaps
    from offset 0. A missing or empty text is one token, the end mark. Repeated rows are packed each for itself;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity, end, id_col, text_col))
    # One count for each length up to a sequence's, however many documents there are.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        list(_places(plan_sequences(counts, capacity))),
        "length bigint, first bigint, stop bigint, sequence bigint, each bigint, place bigint",
    )
    blocks = spark.createDataFrame(
        [(length, -(-n // BLOCK_PIECES)) for length, n in counts.items()], "length bigint, blocks bigint"
    )
    block = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), "blocks").alias("block")
    dealt = pieces.join(F.broadcast(blocks), "length").select(*pieces.columns, block)
    sizes = dealt.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("length", "block").orderBy("id", "piece", "ids_crc32")
    numbered = dealt.withColumn("within", F.row_number().over(within) - 1).join(begins, ["length", "block"])
    number = F.col("begin") + F.col("within")
    nth = number - F.col("first")
    placed = numbered.join(F.broadcast(plan), "length").where((number >= F.col("first")) & (number < F.col("stop")))
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.call_function("div", nth, F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
