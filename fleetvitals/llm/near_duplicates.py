"""Classes of near-duplicate documents: an exact Jaccard join over word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
at least ``percent``/100; a class is a connected component of links. The join never emits
the pairs within a group of copies:

1. Documents with equal sets are one entry, under their smallest id.
2. Entries that share their smallest shingle are likely copies. They are partitioned into
   groups of bounded size, each joined by the bucket's first entry, and linked inside the group.
3. The token-group matrix holds, for every group, the union of its members' rarest shingles,
   enough of them that no link can be missed. An entry meets a group that holds another class
   only through a shared shingle and a fitting size. Of two groups, only the later one's entries
   ask: a stray copy asks a large group, whose many members need not ask for each stray.
4. Such a group is opened only if its whole token union could cover enough of the entry;
   then the entry is compared with the members.
5. Links between classes merge them.

Frequent shingles sort last, so a passage that many documents share does not bring them
together. How many shingles are known to be frequent affects speed, never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed, distinct, map_texts, record_batch, sent_if_small, shingle_sets

GROUP_SIZE = 128
FREQUENT_SHINGLES = 200_000
SIMILAR_PERCENT = 80


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _summaries(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Per document its set's size, digest and smallest shingle; with the first document of
    a batch go the shingles that several of its documents share, of likely copies counting one."""
    for batch in batches:
        sets = list(shingle_sets(batch.column(1).to_pylist()))
        if not sets:
            continue
        digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        least = [int(s[:1].view(np.int64)[0]) if len(s) else None for s in sets]
        tokens = np.sort(np.concatenate(list(dict(zip(least, sets, strict=True)).values())))
        often = distinct(tokens[3:][tokens[3:] == tokens[:-3]])
        counts = np.searchsorted(tokens, often, "right") - np.searchsorted(tokens, often)
        shared = zip(often.view(np.int64).tolist(), counts.tolist(), strict=True)
        yield record_batch(
            schema,
            [
                batch.column(0),
                [len(s) for s in sets],
                digests,
                least,
                [[{"token": t, "n": n} for t, n in shared], *[None] * (len(sets) - 1)],
            ],
        )


def _prefix(tokens: np.ndarray, frequent: np.ndarray, level: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set: two sets that are linked share at least one of them."""
    length = len(tokens) - (percent * len(tokens) + 99) // 100 + 1
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        tokens = tokens[np.argsort(np.where(frequent[at] == tokens, level[at], 0), kind="stable")]
    return tokens[:length]


def _roots(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The class of each member of a group, by links inside the group."""
    members = members.sort_values(["id", "text"]).drop_duplicates("id")
    ids, sets = members["id"].tolist(), list(shingle_sets(members["text"]))
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if root[i] != root[j] and _linked(sets[i], sets[j], percent):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return pd.DataFrame({"id": ids, "class": [ids[r] for r in root]})


def _open_group(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between entries and a group's members, if the group's token union allows any."""
    held, asking = rows[~rows["asks"]], rows[rows["asks"]]
    members = list(zip(held["class"], shingle_sets(held["text"]), strict=True))
    found = set()
    union = distinct(np.concatenate([tokens for _, tokens in members])) if members else np.empty(0, np.uint64)
    for own, tokens in zip(asking["class"], shingle_sets(asking["text"]), strict=True):
        if 100 * len(np.intersect1d(tokens, union, assume_unique=True)) < percent * len(tokens):
            continue
        for other, member in members:
            if other != own and (own, other) not in found and _linked(tokens, member, percent):
                found.add((own, other))
    return pd.DataFrame(sorted(found), columns=["a", "b"])


def merged_classes(links: DataFrame) -> DataFrame:
    """(class, component): the smallest class that each class of ``links`` (a, b) reaches."""
    edges = checkpointed(links.union(links.select("b", "a")).distinct())
    labels = checkpointed(edges.groupBy(F.col("a").alias("class")).agg(F.least("class", F.min("b")).alias("component")))
    while True:
        near = edges.join(labels, edges["b"] == labels["class"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["class"] == near["a"]).select(
            "class", F.col("component").alias("was"), F.least("component", "near").alias("now")
        )
        ahead = labels.select(F.col("class").alias("now"), F.col("component").alias("ahead"))
        step = checkpointed(step.join(ahead, "now").select("class", "was", F.least("now", "ahead").alias("component")))
        labels = step.select("class", "component")
        if step.where(F.col("component") < F.col("was")).isEmpty():
            return labels


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    that the document reaches by links.

    A text without words, or a missing text, has no shingles and is alone in its class.
    Rows with equal ids count as one document in links. A row without an id takes the class
    of documents with the same shingles, or none. Further columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = "id {id}, n bigint, digest binary, least bigint, shared array<struct<token: bigint, n: bigint>>"
    summary = checkpointed(map_texts(texts, _summaries, columns, "id"))

    frequent = (
        summary.select(F.inline("shared")).groupBy("token").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token").limit(FREQUENT_SHINGLES).toPandas()
    )
    tokens = frequent["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    tokens, level = tokens[order], np.log2(frequent["n"].to_numpy(np.float64) + 1).astype(np.uint8)[order]

    by_least = F.col("least")
    entries = (
        summary.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("least").alias("least"))
        .where("id is not null")
    )
    buckets = entries.groupBy("least").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / GROUP_SIZE)
    entries = checkpointed(
        entries.join(buckets, "least").select(
            "digest", "id", "n", "first", "size", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part")
        )
    )
    crowded = entries.where("size > 1")
    joined = crowded.where("id != first").select("id", "first", "part").union(
        crowded.where("id = first").select("id", "first", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))).alias("part"))
    )
    roots = texts.join(sent_if_small(joined), "id").groupBy("first", "part").applyInPandas(
        lambda rows: _roots(rows, percent), f"id {id_type}, class {id_type}"
    )
    roots = roots.groupBy("id").agg(F.min("class").alias("class"))
    entries = checkpointed(
        entries.join(roots, "id", "left").select("digest", "id", "n", "first", "part", F.coalesce("class", "id").alias("class"))
    )

    links = _links_between_groups(entries, texts, tokens, level, id_type, percent)
    entries = entries.join(merged_classes(links), "class", "left").select(
        "digest", F.coalesce("component", "class").alias("component")
    )
    return summary.join(entries, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _links_between_groups(
    entries: DataFrame, texts: DataFrame, frequent: np.ndarray, level: np.ndarray, id_type: str, percent: int
) -> DataFrame:
    def prefixes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist())
            yield record_batch(schema, [batch.column(0), [_prefix(s, frequent, level, percent).view(np.int64) for s in sets]])

    cells = map_texts(texts, prefixes, "id {id}, tokens array<bigint>", "id").join(entries.drop("digest"), "id")
    cells = cells.select(F.explode("tokens").alias("token"), "id", "n", "first", "part", "class")
    several = cells.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    cells = checkpointed(cells.join(several.select("token"), "token"))
    matrix = cells.groupBy("token", "first", "part").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.min("class").alias("low"), F.max("class").alias("high")
    )

    asks, group = cells.alias("q"), matrix.alias("g")
    fits: Column = (
        ((F.col("q.first") > F.col("g.first")) | ((F.col("q.first") == F.col("g.first")) & (F.col("q.part") > F.col("g.part"))))
        & ((F.col("q.class") != F.col("g.low")) | (F.col("q.class") != F.col("g.high")))
        & (100 * F.col("g.most_n") >= percent * F.col("q.n"))
        & (100 * F.col("q.n") >= percent * F.col("g.least_n"))
    )
    meets = asks.join(group, (F.col("q.token") == F.col("g.token")) & fits).groupBy(
        "q.id", "q.class", "q.n", "g.first", "g.part"
    ).agg(F.count("*").alias("shared"), F.min("least_n").alias("least_n"), F.max("most_n").alias("most_n"))
    # Beyond the rarest shingles, two sets share at most what is left of the larger one.
    left = F.ceil(F.greatest("n", "most_n") * percent / 100) - 1
    enough = (100 + percent) * (F.col("shared") + left) >= percent * (F.col("n") + F.col("least_n"))
    meets = checkpointed(meets.where(enough).select("id", "class", "first", "part"))
    turns = meets.groupBy("first", "part").agg(F.ceil(F.count("*") / GROUP_SIZE).cast("int").alias("turns"))
    asking = meets.join(turns, ["first", "part"]).select(
        "first", "part", F.pmod(F.xxhash64("id"), "turns").cast("int").alias("turn"), "id", "class", F.lit(True).alias("asks")
    )
    asked = entries.join(turns, ["first", "part"]).select(
        "first", "part", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "id", "class", F.lit(False).alias("asks")
    )
    return checkpointed(
        texts.join(sent_if_small(asking.union(asked)), "id").groupBy("first", "part", "turn").applyInPandas(
            lambda rows: _open_group(rows, percent), f"a {id_type}, b {id_type}"
        )
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest id stays."""
    copies = near_duplicate_classes(docs, id_col, text_col, percent).where(F.col("component_id") != F.col(id_col))
    return docs.join(copies.select(id_col).distinct(), id_col, "left_anti")
