"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before has kept, and is stored before the next
one starts.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import decontamination, near_duplicates, packing, quality_rules, substring_dedup
from isotherm.llm.columns import set_aside
from isotherm.llm.storage import stored

# Shorter benchmark items are phrases that any text may contain.
LEAST_ITEM_WORDS = 8


def passing_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and those of their source."""
    docs, restore = set_aside(docs, ["source", "text"], [])
    measures = stored(quality_rules.measured(docs), "measures")
    return restore(quality_rules.judged(measures).where("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: shingles of five words, similarity 0.8."""
    docs, restore = set_aside(docs, ["text"], [])
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    found = near_duplicates.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, percent=80)
    return keyed.join(found.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").transform(restore)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 words that occur again; those left empty go."""
    docs, restore = set_aside(docs, ["doc_id", "text", "n_chars"], [])
    cut = substring_dedup.cut_repeats(docs, window=50).where("n_removed < n_words or n_words = 0")
    text = F.coalesce("rest", "text")
    return restore(cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark.

    Items of fewer than LEAST_ITEM_WORDS words, such as "yes" or "the answer",
    are too short to identify a passage: no document goes for them alone.
    """
    docs, restore = set_aside(docs, ["text"], [])
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    words = F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1), "")
    benchmark = benchmark.where(F.size(words) >= LEAST_ITEM_WORDS)
    found = decontamination.contamination(keyed.select("_row", "text"), benchmark).where("n_hit > 0")
    return keyed.join(found.select("_row"), "_row", "left_anti").transform(restore)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048, a row per piece of a document."""
    return packing.pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", passing_rules),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
