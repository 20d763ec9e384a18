"""Line deduplication by templates, as log parsers find them.

Lines are parsed to a fixed depth: by their number of words and their leading words. Within such
a leaf, a template is a line with its variable fields left open: every number,
and one of five stretches of words, each about a fifth of the line. Two lines with a common template
thus agree in about four fifths of their words and differ in one place at most; a line of fewer than five
words has no fifth to leave open. A template that recurs in another document is boilerplate:
it stays in the document with the smallest id and is dropped from the others.

A near duplicate of an earlier document is no carrier of boilerplate for the text they share: it keeps the lines
that began in its original or in another copy of it, and loses those that both have from elsewhere. Copies thus
stay as similar as they were, for near-duplicate removal to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.near_duplicates import SIMILAR_PERCENT
from fleetvitals.llm.text import SHINGLE_WORDS, checkpointed, sent_if_small

LEADING_WORDS = 2
STRETCHES = 5
#: A copy is at most so many times as long as its original, or as short.
MOST_LENGTHS = 2
#: Bits for each id when rows are told apart by them: one row in so many is taken for a listed one in vain.
BITS_PER_ID = 8


def _with_templates(lines: DataFrame) -> DataFrame:
    """``lines`` (id, version, line, words, count) as (id, version, line, templates), the hashes of each line's templates."""
    edge = [(F.col("count") * part / STRETCHES).cast("int") for part in range(STRETCHES + 1)]
    parts = [F.xxhash64(F.slice("words", edge[i] + 1, edge[i + 1] - edge[i])).alias(f"part{i}") for i in range(STRETCHES)]
    lines = lines.select("id", "version", "line", "count", F.xxhash64("count", F.slice("words", 1, LEADING_WORDS)).alias("leaf"), *parts)
    names = [f"part{i}" for i in range(STRETCHES)]
    opened = F.array(*[F.xxhash64(F.lit(i), "leaf", *names[:i], *names[i + 1 :]) for i in range(STRETCHES)])
    whole = F.array(F.xxhash64("leaf", *names))
    return lines.select("id", "version", "line", F.when(F.col("count") >= STRETCHES, opened).otherwise(whole).alias("templates"))


def _version(text: Column) -> Column:
    """A text's length, in the upper half of a number, and a hash: tells the texts of rows with equal ids apart."""
    return F.shiftleft(F.length(text).cast("bigint"), 32).bitwiseOR(F.hash(text).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))


def _shingles(text: Column) -> Column:
    """The distinct shingles of a text as hashes, as near-duplicate removal cuts them."""

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda start: F.hash(F.slice(words, start, SHINGLE_WORDS))))

    # As a lambda's argument the words are split once, not again for every shingle.
    return F.transform(F.array(F.array_remove(F.split(F.lower(text), r"\s+"), "")), cut)[0]


def _copies(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, original): the near duplicates among ``pairs`` (id, first), each with the first document of its line of
    copies. ``texts`` has id and text."""
    pairs = checkpointed(pairs)
    firsts = pairs.select(F.col("first").alias("id")).distinct()
    own = texts.join(sent_if_small(pairs), "id").select("id", "first", _shingles(F.col("text")).alias("own"))
    others = texts.join(sent_if_small(firsts), "id").select(F.col("id").alias("first"), _shingles(F.col("text")).alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    alike = 100 * both >= SIMILAR_PERCENT * (F.size("own") + F.size("other") - both)
    copies = checkpointed(own.join(others, "first").where(alike).groupBy("id").agg(F.min("first").alias("original")))
    while True:
        onward = sent_if_small(copies.select(F.col("id").alias("original"), F.col("original").alias("onward")))
        if copies.join(onward, "original").isEmpty():
            return copies
        further = copies.join(onward, "original", "left")
        copies = checkpointed(further.select("id", F.coalesce("onward", "original").alias("original")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, lines): the positions, from 0, of each text's lines whose template began in an earlier document
    that is no copy of the same text. Lines without words never count."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # In a step of its own, as what stands beside an explode is computed for every line. Numbers and white space are
    # masked in whole texts, which is faster than line by line.
    spaced = F.replace(F.replace("text", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    lines = texts.select("id", _version(F.col("text")).alias("version"), F.regexp_replace(spaced, "[0-9]+", "#").alias("fields"))
    lines = lines.select("id", "version", F.posexplode(F.split("fields", "\n")).alias("line", "content"))
    lines = lines.select("id", "version", "line", F.array_remove(F.split("content", " "), "").alias("words"))
    lines = lines.select("*", F.size("words").alias("count")).where(F.col("count") > 0)
    lines = checkpointed(_with_templates(lines))
    lines = lines.select("id", "version", "line", F.explode("templates").alias("template"))
    recurring = (
        lines.groupBy("template")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min_by(F.shiftright("version", 32), "id").alias("first_length"))
        .where("first < last").drop("last")
    )
    later = checkpointed(lines.join(recurring, "template").where("id > first").drop("template"))
    lengths = F.shiftright("version", 32), F.col("first_length")
    shorter, longer = F.least(*lengths), F.greatest(*lengths)
    copies = _copies(later.where(longer <= MOST_LENGTHS * shorter).select("id", "first").distinct(), texts)
    copies = sent_if_small(copies)
    began = copies.select(F.col("id").alias("first"), F.col("original").alias("began"))
    later = later.join(copies, "id", "left").join(began, "first", "left")
    later = later.where(F.coalesce("original", "id") != F.coalesce("began", "first"))
    return later.groupBy("id", "version").agg(F.collect_set("line").alias("lines"))


def _apart(rows: DataFrame, row_id: Column, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose id may be among ``ids`` (id), and the others, whose id is not.

    Every task gets one bit for each value of a hash, 64 to a row, so no row is shuffled to be told apart.
    """
    size = F.lit(BITS_PER_ID * max(ids.count(), 1)).cast("bigint")

    def place(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), size)
        return F.shiftright(bit, 6), (bit % 64).cast("int")

    word, bit = place(F.col("id"))
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bits = F.broadcast(checkpointed(ids.groupBy(word.alias("word")).agg(F.bit_or(set_bit).alias("bits"))))
    word, bit = place(row_id)
    listed = (word == F.col("word")) & (F.getbit("bits", bit) == 1)
    return rows.join(bits, listed, "left_semi"), rows.join(bits, listed, "left_anti")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with recurring lines dropped from ``text_col``, and ``n_dropped_lines`` (bigint).

    Every row stays. A missing or empty text and a row without an id are returned as they are;
    rows with equal ids are one document and keep what they share. A column named ``n_dropped_lines`` is replaced.
    """
    repeated = checkpointed(repeated_lines(docs, id_col, text_col))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    text = F.col("row")[text_col]
    # Only texts that may lose lines are shuffled.
    changing, others = _apart(rows, F.col("row")[id_col], repeated)
    changing = changing.join(repeated, (F.col("row")[id_col] == F.col("id")) & (_version(text) == F.col("version")), "left")
    rows = changing.select("row", "lines").union(others.select("row", F.lit(None).cast("array<int>").alias("lines")))
    content = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(content) - 1), "lines")
    rest = F.array_join(F.transform(kept, lambda line: F.get(content, line)), "\n")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns[text_col] = F.when(F.col("lines").isNotNull(), rest).otherwise(text)
    columns["n_dropped_lines"] = F.when(F.col("lines").isNotNull(), F.size("lines")).otherwise(0).cast("bigint")
    return rows.select(*[column.alias(name) for name, column in columns.items()])
