"""License scan: fuzzy search for short license notices, with spans.

A notice that may differ in ``edits`` characters is split into ``edits`` + 1 pieces. By the pigeonhole
principle every occurrence holds one piece unchanged, so a plain search for the pieces finds all
candidates; bounded-error matching then verifies each one and reports its span and its edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.text import map_texts, record_batch, utf8


class Notice(NamedTuple):
    """Words of a notice, lower-cased and separated by spaces. Without edits it must match whole words."""

    label: str
    words: str
    edits: int = 0


#: Short names that identify a license wherever their words stand together.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))

#: Opening words of the usual notices, one edit allowed for about ten characters.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "licensed under a creative commons attribution", 4),
    Notice("cc-by-nc", "licensed under cc by nc", 2),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("mit", "released under the mit license", 2),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("reserved", "all rights reserved", 1),
)

#: Everything but ASCII letters and digits, and non-ASCII characters, separates words.
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_COLUMNS = "id {id}, n_words bigint, notices array<struct<label: string, first_word: bigint, n_words: bigint, edits: int, named: boolean>>"


@lru_cache(maxsize=1000)
def _pieces(notice: Notice) -> tuple[list[tuple[int, bytes]], regex.Pattern]:
    text = utf8(notice.words)
    if not notice.edits:
        return [(0, b" " + text + b" ")], regex.compile(b" " + regex.escape(text, literal_spaces=True) + b" ")
    cuts = [len(text) * part // (notice.edits + 1) for part in range(notice.edits + 2)]
    pattern = regex.compile(b"(?e)(?:" + regex.escape(text, literal_spaces=True) + b"){e<=%d}" % notice.edits)
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pattern


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def _spans(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """Start, end and edits of each place of the notice in a text with a space around each word."""
    pieces, pattern = _pieces(notice)
    end = 1
    for start in sorted({at - offset for offset, piece in pieces for at in _places(text, piece)}):
        if start < end - 1 - notice.edits:
            continue
        low = max(end - 1, start - notice.edits)
        found = pattern.search(text, low, start + len(notice.words) + 2 * notice.edits + 2)
        if found:
            end = found.end()
            yield found.start(), end, sum(found.fuzzy_counts)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NAMES + NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_words and ``notices``, an array of the places found: label,
    first word (from 0), number of words touched, edits, and whether the notice is a name without edits.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lower-cased. A missing
    or empty text has no words and no notices.
    """

    def scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for value in batch.column(1):
                words = utf8(value.as_py()).lower().translate(_SPACED).split()
                text = b" " + b" ".join(words) + b" "
                places = []
                for notice in notices:
                    counted, spaces = 0, -1
                    for start, end, edits in _spans(text, notice):
                        spaces += text.count(b" ", counted, start + 1)
                        counted = start + 1
                        touched = len(text[start:end].split())
                        places.append({"label": notice.label, "first_word": spaces, "n_words": touched, "edits": edits, "named": not notice.edits})
                sizes.append(len(words))
                found.append(places)
            yield record_batch(schema, [batch.column(0), sizes, found])

    return map_texts(docs, scan, _COLUMNS, id_col, text_col).withColumnRenamed("id", id_col)


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_words; the places of license names as n_base, first_word and
    last_word, with base_labels; labels of all notices; and score, 1 less the share of characters edited in the
    best match (0 without any). Labels are distinct, sorted and comma-joined. ``notices`` has all places.
    """
    found = find_notices(docs, NAMES + NOTICES, id_col, text_col)
    lengths = F.create_map(*[F.lit(x) for x in {n.label: float(min(len(m.words) for m in NOTICES if m.label == n.label)) for n in NOTICES}.items() for x in x])
    named = F.filter("notices", lambda n: n["named"])

    def joined(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda n: n["label"]))), ",")

    starts = F.transform(named, lambda n: n["first_word"])
    scores = F.transform("notices", lambda n: 1 - n["edits"] / lengths[n["label"]])
    return found.select(
        id_col, "n_words", F.size(named).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"), "notices",
    )
