"""Benchmark decontamination: find passages of test items inside documents.

For each item a document's windows of the item's own length are fingerprinted with SimHash, and the
windows near the item's fingerprint are compared with it exactly, by weighted Jaccard similarity of
their shingles. Which items a document meets is looked up: each item is filed under its rarest shingles, as many as
a similar window cannot lack all at once. Work thus grows with the passages found, not with documents times items.

Blocks of the fingerprints would be no such index. At this similarity 20 of 64 bits may differ, so a block of 16 bits
has to allow for 5 that do, and a third of all items would pass for any window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.text import SHINGLE_WORDS, hashed_words, map_texts, record_batch, shingles, utf8

SIMILARITY = 0.8
#: Twice the bits that differ on average at the least similarity, and over three deviations more than that average.
RADIUS = 20
ITEMS_AT_ONCE = 20_000
#: Windows fingerprinted together, which bounds memory in long texts.
WINDOWS_AT_ONCE = 4096

#: ASCII punctuation separates words, as quotes and list marks stick to copied passages.
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Item(NamedTuple):
    item_id: object
    shingles: np.ndarray
    weights: np.ndarray
    fingerprint: np.uint64


class Index(NamedTuple):
    """Items filed under shingles: those of ``keys[i]`` are ``filed[edges[i]:edges[i + 1]]``."""

    items: list[Item]
    keys: np.ndarray
    edges: np.ndarray
    filed: np.ndarray


def _hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    return hashed_words(utf8(text).lower().translate(_SPACED) for text in texts)


def _fingerprints(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` shingles from each start."""
    signs = np.unpackbits(tokens.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + length] > sums[starts], axis=1).view(np.uint64)[:, 0]


def _similarity(window: np.ndarray, item: Item) -> float:
    """Weighted Jaccard: a shingle weighs as often as it occurs."""
    tokens, counts = np.unique(window, return_counts=True)
    _, ours, theirs = np.intersect1d(tokens, item.shingles, assume_unique=True, return_indices=True)
    both = np.minimum(counts[ours], item.weights[theirs]).sum()
    return float(both / (counts.sum() + item.weights.sum() - both))


def _index(items: list[Item]) -> Index:
    """Each item under its rarest shingles, until those weigh more than a similar window can lack."""
    every, common = np.unique(np.concatenate([item.shingles for item in items]), return_counts=True)
    keys = []
    for item in items:
        rarest = np.argsort(common[np.searchsorted(every, item.shingles)], kind="stable")
        weights = item.weights[rarest]
        keys.append(item.shingles[rarest[np.cumsum(weights) - weights <= np.ceil((1 - SIMILARITY) * weights.sum())]])
    filed = np.repeat(np.arange(len(items)), [len(own) for own in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    return Index(items, keys, np.append(starts, len(order)), filed[order])


def _filed_items(tokens: np.ndarray, index: Index) -> Iterator[tuple[Item, np.ndarray]]:
    """The items filed under any of the tokens, each with the places of those tokens."""
    key = np.minimum(np.searchsorted(index.keys, tokens), len(index.keys) - 1)
    places = np.flatnonzero(index.keys[key] == tokens)
    if not len(places):
        return
    first = index.edges[key[places]]
    count = index.edges[key[places] + 1] - first
    numbers = index.filed[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    order = np.argsort(numbers, kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    places = np.repeat(places, count)[order]
    for number, start, end in zip(found, starts, np.append(starts[1:], len(order)), strict=True):
        yield index.items[number], places[start:end]


def _windows(places: np.ndarray, size: int, length: int) -> Iterator[np.ndarray]:
    """The starts of all windows of ``size`` tokens that cover a place, in runs without gaps."""
    first, last = np.maximum(places - size + 1, 0), np.minimum(places, length - size)
    new = np.flatnonzero(first[1:] > last[:-1] + 1) + 1
    for start, end in zip(first[np.append(0, new)], last[np.append(new - 1, len(last) - 1)], strict=True):
        for part in range(start, end + 1, WINDOWS_AT_ONCE):
            yield np.arange(part, min(part + WINDOWS_AT_ONCE, end + 1))


def _leaks(tokens: np.ndarray, index: Index) -> Iterator[tuple[Item, int, float]]:
    """Each item found, with its best window's first word and similarity."""
    for item, places in _filed_items(tokens, index):
        length = int(item.weights.sum())
        size = min(length, len(tokens))
        if size < SIMILARITY * length:
            continue
        best = (0.0, 0)
        for starts in _windows(places, size, len(tokens)):
            prints = _fingerprints(tokens[starts[0] : starts[-1] + size], starts - starts[0], size)
            close = starts[np.bitwise_count(prints ^ item.fingerprint) <= RADIUS]
            best = max(best, max(((_similarity(tokens[s : s + size], item), -int(s)) for s in close), default=best))
        if best[0] >= SIMILARITY:
            yield item, -best[1], best[0]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``, ``item_col``, first_word, n_words, similarity.

    Words are compared without case (A-Z) and punctuation. An item of fewer than five words is one shingle of that many
    words, found wherever they stand together; an item or document without words, or with a missing text, matches
    nothing. Repeated rows are each searched and found. Items go to the tasks in parts of at most about
    ``ITEMS_AT_ONCE``; each part reads the documents once.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    item_type = benchmark.schema[item_col].dataType.simpleString()
    found = [
        _find_part(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect(), item_type, id_col, text_col)
        for part in range(parts)
    ]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks.withColumnsRenamed({"id": id_col, "item": item_col})


def _find_part(docs: DataFrame, rows: list, item_type: str, id_col: str, text_col: str) -> DataFrame:
    by_width = defaultdict(list)
    for row, words in zip(rows, _hashes(row["text"] for row in rows), strict=True):
        tokens = shingles(words)
        if len(tokens):
            distinct, weights = np.unique(tokens, return_counts=True)
            fingerprint = _fingerprints(tokens, np.zeros(1, np.int64), len(tokens))[0]
            by_width[min(len(words), SHINGLE_WORDS)].append(Item(row["item"], distinct, weights, fingerprint))
    indexes = {width: _index(items) for width, items in by_width.items()}

    def search(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, words in zip(batch.column(0), _hashes(batch.column(1).to_pylist()), strict=True):
                for width, index in indexes.items():
                    for item, start, similarity in _leaks(shingles(words, width), index):
                        length = int(item.weights.sum()) + width - 1
                        found.append((doc.as_py(), item.item_id, start, min(length, len(words)), similarity))
            yield record_batch(schema, list(zip(*found, strict=True)) or [[]] * 5)

    columns = f"id {{id}}, item {item_type}, first_word bigint, n_words bigint, similarity double"
    return map_texts(docs, search, columns, id_col, text_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark, id_col, text_col)
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")
