"""How far the sources of a language differ in their words, and by which terms.

Every source of a language, and the language itself, gives each of the language's terms a smoothed share of
its words, in billionths. Two shares p and q differ by (p - q)² / (p + q), rounded down; integers and decimals
keep all of this exact.

Ranking a source's terms looks at no term by itself at first. Terms with the same counts in the source and in
the language form one cell and differ alike, so the difference is found once per cell. Cells rank by how many
terms lie in front of them, those with equal differences together, and only the cells that reach the wanted
ranks are expanded into terms, in the order of their UTF-8 bytes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed, record_batch

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: A task sends its counts on when it holds this many.
HELD_COUNTS = 500_000
#: Shares that a task compares at a time.
BLOCK_SHARES = 2_000_000

#: Terms are runs of letters and of everything beyond ASCII; only A-Z change their case.
_TO_TERMS = bytes(byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, summed over many documents; each
    language and source also has a row without a term."""
    schema = pa.schema(
        {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "docs": pa.int64()}
    )
    words, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in words.items():
            terms = [None, *counts]
            seen = documents[lang, source]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *counts.values()], [0, *map(seen.get, counts)]]
            yield record_batch(schema, columns)
        words.clear()
        documents.clear()

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, source, text in zip(langs, sources, batch.column(2), strict=True):
            terms = text.as_py().translate(_TO_TERMS).split()
            words[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, words.values())) > HELD_COUNTS:
            yield from counted()
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``count`` in ``total`` words over ``terms`` terms, in billionths."""
    part = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    Part ``pair`` ranks all other sources of the language by their difference over all its terms, part ``term``
    the ``top`` terms that the source uses more than its language does. A language's terms are those in at
    least ``least_documents`` of its documents. Ties rank by item. Missing texts, languages and sources count as empty
    ones; repeated rows count repeatedly; an empty table gives no rows. The result holds every pair of a
    language's sources, so the list of sources itself is taken to fit into a task.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(name, F.lit("")) for name in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n bigint, docs bigint")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted = checkpointed(counted.withColumn("term", F.col("term").cast("string")))

    of_term = Window.partitionBy("lang", "term")
    held = counted.where("term is not null").select(
        "lang", "source", "term", "n",
        F.sum("n").over(of_term).alias("lang_n"),
        F.sum("docs").over(of_term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(of_term)).cast("int").alias("first"),
    )
    held = checkpointed(held.where(F.col("lang_docs") >= least_documents).drop("lang_docs"))

    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("firsts"))
    groups = counted.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
    by_lang = defaultdict(list)
    for row in groups.fillna(0).orderBy("lang", "source").collect():
        by_lang[row["lang"]].append(row)
    numbered = [
        (lang, row["source"], number, row["total"], sum(r["firsts"] for r in rows), sum(r["total"] for r in rows))
        for lang, rows in by_lang.items() for number, row in enumerate(rows)
    ]
    groups = spark.createDataFrame(numbered, "lang string, source string, number int, total bigint, terms bigint, lang_total bigint")
    parts = _ranked_sources(held, groups, by_lang).unionByName(_ranked_terms(held, groups, top))
    return parts.select("lang", "source", "part", "item", "value", "rank")


def _ranked_terms(held: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    key = ["lang", "source"]
    cells = held.groupBy(*key, "n", "lang_n").agg(F.count("*").alias("members")).join(groups, key)
    p, q = (_share(F.col(n), F.col(total), F.col("terms")) for n, total in (("n", "total"), ("lang_n", "lang_total")))
    cells = cells.withColumns({"p": p, "q": q}).where("p > q").withColumn("value", _difference(F.col("p"), F.col("q")))
    # Cells of one value are neighbours; the terms of greater values lie in front of all of them.
    in_front = Window.partitionBy(*key).orderBy(F.desc("value")).rangeBetween(Window.unboundedPreceding, -1)
    leading = cells.withColumn("in_front", F.coalesce(F.sum("members").over(in_front), F.lit(0))).where(F.col("in_front") < top)
    terms = held.join(leading.select(*key, "n", "lang_n", "value"), [*key, "n", "lang_n"])
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("value"), "term"))
    ranked = terms.select(*key, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank"))
    return ranked.where(F.col("rank") <= top)


def _ranked_sources(held: DataFrame, groups: DataFrame, by_lang: dict[str, list]) -> DataFrame:
    terms = {lang: sum(row["firsts"] for row in rows) for lang, rows in by_lang.items()}
    # What each source gives a term that it lacks.
    absent = {
        lang: np.array([1 + 2_000_000_000 // (row["total"] + 2 * terms[lang]) for row in rows], np.int64)
        for lang, rows in by_lang.items() if terms[lang]
    }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Differences summed over a task's terms, for each pair of a language's sources once."""
        schema = pa.schema({"lang": pa.string(), "a": pa.int32(), "b": pa.int32(), "value": pa.int64()})
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            lists = batch.column(1)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            numbers, shares = (column.to_numpy() for column in lists.flatten().flatten())
            for lang in set(langs):
                default = absent[lang]
                rows = np.flatnonzero(langs == lang)
                if lang not in sums:
                    sums[lang] = np.zeros((len(default), len(default)), np.int64)
                step = max(1, BLOCK_SHARES // len(default))
                for start in range(0, len(rows), step):
                    block = rows[start : start + step]
                    lengths = ends[block + 1] - ends[block]
                    at = np.repeat(ends[block] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                    table = np.tile(default, (len(block), 1))
                    table[np.repeat(np.arange(len(block)), lengths), numbers[at]] = shares[at]
                    for a in range(len(default) - 1):
                        p, q = table[:, a : a + 1], table[:, a + 1 :]
                        sums[lang][a, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        for lang, values in sums.items():
            a, b = np.triu_indices(len(values), 1)
            yield record_batch(schema, [[lang] * len(a), a, b, values[a, b]])

    share = _share(F.col("n"), F.col("total"), F.col("terms")).alias("share")
    shares = held.join(F.broadcast(groups), ["lang", "source"]).select("lang", "term", "number", share)
    listed = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("shares"))
    sums = listed.select("lang", "shares").mapInArrow(compare, "lang string, a int, b int, value bigint")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    source = groups.select("lang", F.col("number").alias("own"), "source")
    other = groups.select("lang", F.col("number").alias("others"), F.col("source").alias("item"))
    pairs = source.join(other, "lang").where("own != others")
    pairs = pairs.withColumns({"a": F.least("own", "others"), "b": F.greatest("own", "others")}).join(sums, ["lang", "a", "b"], "left")
    value = F.coalesce("value", F.lit(0)).alias("value")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value)
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
