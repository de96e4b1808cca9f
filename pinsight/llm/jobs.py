"""The corpus operators applied to the stored tables, with production settings.

Each job takes a session and a folder of Parquet tables, applies one operator
to all rows of its table and returns its rows in a compact form: identifiers,
counts and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinsight.llm import fingerprints, jaccard_join, language_id, license_scan, mixing, packing, quality_rules, substring_dedup, topk_search, url_filter, warc
from pinsight.llm.vector_blocks import scaled
from pinsight.llm.words import word_count


def stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.filter_urls(stored(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(stored(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.identify_languages(stored(spark, folder, "documents"), held_out)


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(stored(spark, folder, "documents")).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept"
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and see how near an edited copy and the next document are."""
    return fingerprints.compare_with_edited(stored(spark, folder, "documents"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    found = license_scan.scan_licenses(stored(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles are similar by 0.8 or more."""
    return jaccard_join.near_duplicates(stored(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut 13-word passages that a document with a smaller id has, from every document."""
    kept = substring_dedup.remove_repeats(stored(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select(
        "doc_id",
        (word_count(F.col("text")) + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(words, 256).alias("kept_sha256"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed archives and return what they hold."""
    return warc.archive_pages(stored(spark, folder, "pages"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document in a mix of the sources by weight."""
    return mixing.mix_sources(stored(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def search_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows most similar to each query vector, exactly; every row whose id 20 divides is a query."""
    rows = stored(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding"), 64).alias("vector"))
    return topk_search.top_k(rows.where(F.col("vec_id") % 20 == 0), rows)
