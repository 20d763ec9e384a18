"""Packing documents into sequences: exact token ids, whole coverage and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetvitals.llm.packing import pack_documents, plan_sequences

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


def _ids(texts):
    encode = Tokenizer.from_file(os.path.expandvars(TOKENIZER)).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


@pytest.mark.parametrize("capacity", [16, 1024])
def test_sequences_hold_every_token_once(spark, capacity):
    chance = random.Random(3)
    odd = [
        None, "", " ", "<|endoftext|> a<|endoftext|>", "\n\n  \t x", "it's we'LL", "\x1c\x1d a\x85b  c　 d", "日本語のテキスト", "👩‍👩‍👧", "a" * 3000,
        "é" * 500, "x y " * 600_000, "١٢٣ ½ ²x", "​﻿ z", "\r\n a\r", "é ́",
    ]
    texts = odd + [" ".join(chance.choices(["plain", "words", "Übung", "12,5", "of"], k=chance.randint(1, 900))) for _ in range(60)]
    docs = [(i, text, 7, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(docs + docs[-5:], "doc_id long, text string, length int, block string")
    rows = pack_documents(docs, TOKENIZER, capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for number, ids in enumerate(_ids(texts)):
        first = (len(ids) - 1) % capacity + 1
        cuts = [0, *range(first, len(ids), capacity), len(ids)]
        want = [(i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert sorted(pieces[number]) == sorted(want * (2 if number >= len(texts) - 5 else 1))
    for held in sequences.values():
        place = 0
        for offset, length in sorted(held):
            assert offset == place
            place += length
        assert place <= capacity


def test_plans_hold_every_piece_in_few_sequences():
    chance = random.Random(1)
    for trial in range(200):
        capacity = chance.choice([8, 50, 1024])
        counts = Counter(chance.randint(1, capacity) for _ in range(chance.randint(0, 80)))
        if trial % 3 == 0:
            counts = Counter({length: n * 10**8 for length, n in counts.items()})
        held = Counter()
        for amount, lengths in plan_sequences(dict(counts), capacity, chance.randint(1, 40)):
            assert amount > 0 and sum(length * n for length, n in lengths) <= capacity
            for length, n in lengths:
                held[length] += amount * n
        assert held == counts
    # Best fit alone would put the long pieces together and need 833,334 sequences.
    assert sum(n for n, _ in plan_sequences({400: 1_000_000, 300: 1_000_000})) <= 750_002
    even = {length: 1000 for length in range(1, 1024)}
    assert sum(n for n, _ in plan_sequences(even)) <= 1.01 * sum(length * n for length, n in even.items()) / 1024


def test_empty_table_gives_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
