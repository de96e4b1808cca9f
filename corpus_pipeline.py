"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them
in the same columns; the last returns the pieces of training sequences.
The stages read ``doc_id``, ``text`` and ``source`` and hand on all other
columns as they are, whatever their names; only ``n_chars`` follows the text. A
NULL text is an empty one, which the first stage rejects. Repeated rows are
copies, of which one stays. From an empty table comes an empty result.

Between stages the documents are written as Parquet in the session's shared
folder, so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinsight.config import run_folder
from pinsight.llm import jaccard_join, mixing, packing, quality_rules, substring_dedup
from pinsight.llm.columns import bring_back, set_aside


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = quality_rules.judge_quality(set_aside(docs, "text"), measures=False)
    return bring_back(judged.where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with similar word shingles."""
    return jaccard_join.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    cut = bring_back(substring_dedup.remove_repeats(set_aside(docs, "doc_id", "text")), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    mixed = mixing.mix_sources(set_aside(docs, "doc_id", "text", "source"))
    return bring_back(mixing.take_copies(mixed), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the last one's rows."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
