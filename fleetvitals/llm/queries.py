"""The language-model data operators, applied to a folder of tables.

Each function takes a session and the folder that holds ``documents``, ``pages``, ``labels`` and ``benchmark``
as Parquet tables, and applies one operator to a whole table with production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm import (
    decontamination,
    license_notices,
    line_quality,
    line_templates,
    near_duplicates,
    packing,
    page_archive,
    page_text,
    source_divergence,
    source_mix,
    toxicity,
    url_reputation,
)
from fleetvitals.sources.tables import new_work_dir, table_path

#: Hand-written verdicts on hosts and paths.
URL_RULES = (
    url_reputation.Rule("allow", "com"),
    url_reputation.Rule("block", "example.com", "/en/"),
    url_reputation.Rule("allow", "www.example.com", "/en/"),
    url_reputation.Rule("block", "net", "/es/"),
    url_reputation.Rule("block", "net", "/fr/"),
)
TOXIC_SCORE = 0.5
TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.

    A URL's path ends in the number of the document published there; hosts earn their reputation from the documents
    labelled as low quality or toxic.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    document = F.regexp_extract(url_reputation.url_parts(F.col("url"))[1], r"/(\d{1,18})(?:\.\w+|/)?$", 1)
    urls = pages.select("url", document.try_cast("bigint").alias("doc_id")).where("doc_id is not null")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return url_reputation.judge_urls(pages, URL_RULES, urls.join(labels, "doc_id").select("url", bad.alias("bad")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents, by a checksum of the id, never lends its labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    cleaned = line_templates.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of sources by weight, with at most three epochs."""
    return source_mix.mix_documents(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document, with their places."""
    return license_notices.license_labels(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and places."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC files in the shared work folder and read their records back."""
    archive = new_work_dir(spark, "page-archive")
    files = f"{archive}/warc"
    page_archive.write_archive(_table(spark, folder, "pages"), archive)
    page_archive.write_warc(spark, archive, files)
    return page_archive.read_warc(spark, files, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document, and whether it is kept."""
    return line_quality.line_quality(_table(spark, folder, "documents")).drop("clean_text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), TOKENIZER)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from the other sources of its language, and its ten most telling terms."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))
