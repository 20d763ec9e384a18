"""Quality rules that clean documents line by line before judging them whole.

Each line is held against rules for punctuation, navigation and boilerplate, and lines that fail
one are removed. A document is then rejected if it is too short or repeats itself, or if the
removed lines held too much of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetvitals.llm.text import hashed_words, map_texts, record_batch, shingles, utf8

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST_PERCENT = 50

SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
#: Text that belongs to a site rather than to its article.
BOILERPLATE = re.compile(
    r"all rights reserved|cookies?\b.{0,40}\b(?:accept|policy|consent)|privacy policy|terms of (?:use|service)"
    r"|enable javascript|subscribe to our|sign up for|click here|lorem ipsum|licen[sc]ed under|released under the",
    re.IGNORECASE,
)
#: Separators between the entries of a menu or a path of pages.
MENU = re.compile(r"(?:^|\s)[|>»·•/](?=\s|$)")
_COLUMNS = (
    "id {id}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, lost_percent double, clean_text string"
)


def failed_rule(line: str) -> str | None:
    """The rule that a line with words breaks, if any."""
    words = line.split()
    if 5 * len(MENU.findall(line)) >= len(words) > 2:
        return "navigation"
    marks = sum(map(line.count, SYMBOLS)) + sum(map(line.count, ("!!", "??")))
    if 2 * marks >= len(words) > 1:
        return "punctuation"
    if len(words) <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(hashes) < 4:
        return 0
    windows = shingles(hashes, 3)
    order = np.argsort(windows)
    again = windows[order][1:] == windows[order][:-1]
    starts = np.zeros(len(hashes), bool)
    starts[order[1:][again]] = starts[order[:-1][again]] = True
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    return int(covered.sum())


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_percent (words in removed lines) and clean_text.

    Words stand between ASCII white space. A missing text counts as empty; both fail for having too few words.
    """

    def judge(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = [_judge(text, words) for text, words in zip(texts, hashed_words(map(utf8, texts)), strict=True)]
            yield record_batch(schema, [batch.column(0), *(zip(*rows, strict=True) if rows else [[]] * 9)])

    return map_texts(docs, judge, _COLUMNS, id_col, text_col).withColumnRenamed("id", id_col)


def _judge(text: str, words: np.ndarray) -> tuple:
    repeated = _repeated_words(words)
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(SPACE)]
    failed = {line for line in set(filled) if failed_rule(line)}
    lost = sum(len(utf8(line).split()) for line in filled if line in failed)
    base_failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated,
        base_failed,
        not base_failed and 100 * lost <= MOST_LOST_PERCENT * len(words),
        100 * lost / max(1, len(words)),
        "\n".join(line for line in lines if line not in failed),
    )
