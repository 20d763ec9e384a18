"""Mixing sources to target weights by capped water-filling.

Every source should give words in proportion to its weight. A source too small for its share
is clamped at a maximum number of epochs, and what it cannot give is shared out again by weight
among the others, until no source is above its cap. Each source then repeats all its documents a
whole number of times, and for the rest takes documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed

MOST_EPOCHS = 3
SEED = 17
BINS = 4096


def source_targets(sources: DataFrame, most_epochs: float = MOST_EPOCHS, total: float | None = None) -> DataFrame:
    """``sources`` (source, size, weight) with ``target``, the words each source should give.

    ``total`` is what all give together: by default all sizes once, and never more than the caps
    allow. Weights must be positive; a source of size 0 gives nothing.
    """
    sources = checkpointed(sources)
    cap = F.col("size") * F.lit(float(most_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= level * F.col("weight")
        state = sources.agg(
            F.count_if(full).alias("clamped"), F.sum(F.when(full, cap)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("free"), F.sum("size").alias("size"),
        ).first()
        if state["clamped"] == clamped or not state["free"]:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        clamped = state["clamped"]
        left = (state["size"] if total is None else total) - (state["given"] or 0.0)
        level = max(level, left / state["free"])


def mix(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", seed: int = SEED, carried: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (``id_col``, source, size) with source_size, target and ``taken``, the words that the
    mix takes from each document, repetitions counted.

    ``targets`` has one row per source; a missing source is a source of its own. A source's words add
    up to its target, rounded: only the last document in its random order gives a part of itself.
    Runs with one seed take the same words. Columns named in ``carried`` come along.
    """
    # A missing source is named by a flag beside an empty name, so that one hash partitioning serves every step.
    name, missing = F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("missing")
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(id_col, name, missing, "size", draw.alias("draw"), F.pmod(draw, F.lit(BINS)).alias("bin"), *carried)
    of_bin = ["name", "missing", "bin"]
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(of_bin).orderBy("draw", id_col, "size").rowsBetween(*before)
    across = Window.partitionBy("name", "missing").orderBy("bin").rowsBetween(*before)
    rows = rows.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))

    epochs = F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0))
    targets = targets.select(name, missing, "target", F.col("size").alias("source_size"), epochs.alias("epochs"))
    bins = docs.groupBy(name, missing, F.pmod(draw, F.lit(BINS)).alias("bin")).agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("earlier_bins", F.coalesce(F.sum("bin_size").over(across), F.lit(0))).join(targets, ["name", "missing"])
    rest = F.round("target") - F.col("epochs") * F.col("source_size") - F.col("earlier_bins") - F.col("earlier")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest.cast("bigint")))
    return rows.join(bins, of_bin).select(
        id_col, F.when(~F.col("missing"), F.col("name")).alias("source"), "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + part).cast("bigint").alias("taken"), *carried,
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``docs`` as (id, source, size, text)."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.col(text_col).alias("text"))


def _targets(docs: DataFrame, weights: int) -> DataFrame:
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return source_targets(docs.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", place % weights + 1))


def mix_documents(docs: DataFrame, weights: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document's part in a mix: ``id_col``, source, size, source_size, target and taken.

    A size is the number of words between ASCII white space, 0 for a missing text. Sources in the order
    of their code points, a missing source last, weigh 1, 2, ... up to ``weights``, and again from 1.
    """
    docs = checkpointed(_sized(docs, id_col, text_col, source_col).drop("text"))
    return mix(docs, _targets(docs, weights), "id").withColumnRenamed("id", id_col)


def mixed_texts(docs: DataFrame, weights: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``mix_documents`` that give any words, with these words as ``text_col``.

    A text is repeated as often as it is taken whole, each time on a new line, and then once more up to the
    last word taken. It has ``taken`` words.
    """
    docs = _sized(docs, id_col, text_col, source_col)
    rows = mix(docs, _targets(docs, weights), "id", carried=("text",)).where("taken > 0")
    whole, rest = F.floor(F.col("taken") / F.col("size")).cast("int"), (F.col("taken") % F.col("size")).cast("int")
    # Cut at the ends of words, so that the white space between them stays.
    begun = F.array_join(F.slice(F.split("text", r"(?<=\S)(?=\s)"), 1, rest), "")
    parts = F.concat(F.array_repeat("text", whole), F.when(rest > 0, F.array(begun)).otherwise(F.array().cast("array<string>")))
    return rows.withColumn("text", F.array_join(parts, "\n")).withColumnsRenamed({"id": id_col, "text": text_col})
