"""Benchmark items in documents, against a comparison of every window with every item. The texts are random words."""

from __future__ import annotations

import random
from collections import Counter

from fleetvitals.llm import decontamination


def _shingles(words, width):
    width = min(width, len(words))
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else Counter()


def _alike(text, item):
    """The greatest similarity of an item to any window of its length."""
    words, item = text.lower().split(), item.lower().split()
    if not words or not item:
        return 0.0
    width, size = min(5, len(item)), min(len(item), len(words))
    theirs, best = _shingles(item, width), 0.0
    for start in range(len(words) - size + 1):
        ours = _shingles(words[start : start + size], width)
        best = max(best, (ours & theirs).total() / (ours | theirs).total())
    return best


def test_every_similar_window_is_found(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]

    def text(n):
        return rng.choices(vocabulary, k=n)

    opening = text(12)
    items = [(opening if i % 2 else []) + text(rng.choice([1, 3, 4, 5, 9, 30, 60, 120])) for i in range(20)]
    docs = [[], text(2), text(400)]
    for item in items:
        passage = list(item)
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = "changed"
        cut = rng.randrange(1 + len(passage) // 6)
        docs += [text(rng.randrange(80)) + passage[cut:] + text(rng.randrange(80)), item[cut:], item * 3]
    docs, items = [" ".join(words) for words in docs], [" ".join(words) for words in items]
    expected = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if _alike(text, item) >= 0.8}
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert len(expected) > 40


def test_short_items_inside_texts_and_odd_rows(spark):
    docs = [(1, "so: What is Osmosis? he asked"), (1, "again what is osmosis"), (2, "what is it"), (None, "what is osmosis"), (3, None), (4, ""), (5, "x" * 500_000)]
    docs = spark.createDataFrame([(*row, "kept") for row in docs], "doc_id long, text string, item string")
    items = spark.createDataFrame([(7, "What is osmosis?"), (8, None), (9, " ?"), (None, "is it")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7, 1, 3), (1, 7, 1, 3), (None, 7, 0, 3), (2, None, 1, 2)}
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()} == {None, 3, 4, 5}
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
