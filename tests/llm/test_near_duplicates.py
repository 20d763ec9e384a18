"""The near-duplicate join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from fleetvitals.llm import near_duplicates


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    def lower(text):
        return "".join(c.lower() if c.isascii() else c for c in text or "").split()

    sets = {}
    for i, text in texts.items():
        words = lower(text)
        size = min(5, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * both >= 80 * either and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def made_up_texts(seed: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=30)
    texts: list[str | None] = [None, "", "  \n", "One two", "one  TWO", "one two three", "Ünder the Ü", "ünder the ü"]
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(5, 120))
        if draw.random() < 0.5:
            base[draw.randint(0, len(base)) :] = passage
        for _ in range(draw.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("seed", "group_size"), [(1, 128), (2, 3), (3, 2)])
def test_same_classes_as_all_pairs(spark, monkeypatch, seed, group_size):
    monkeypatch.setattr(near_duplicates, "GROUP_SIZE", group_size)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, class string")
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force(texts)
    assert len(rows) == len(texts)


def test_one_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(3, text, "b"), (1, text + " end", "a"), (2, None, None), (5, "", None), (None, text, "c"), (3, text, "b")],
        "doc_id long, text string, digest string",
    )
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 5]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(docs).count() == 0
