"""Prepare a corpus for language-model training: five stages, each stored as Parquet before the next one reads it.

Run as a job with `run(spark, folder)`, where `folder` holds `documents`, `labels` and `benchmark`. Each stage takes
(spark, docs, folder) and returns the documents that it keeps, with their columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import bpe, contamination, jobs, near_duplicates, personal_data, toxicity
from ticketlake.llm.tasks import stored


def keep_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents without those whose doc_id is in `verdicts`; documents without an id stay."""
    return docs.join(verdicts.select("doc_id").where("doc_id is not null").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity tagger finds more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, jobs.read(spark, folder, "labels"))
    return keep_rows(docs, scored.where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of each id."""
    grouped = near_duplicates.group_near_duplicates(docs).where("doc_id is not null")
    kept = keep_rows(docs, grouped.where("doc_id != component_id"))
    repeated = grouped.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return keep_rows(kept, repeated).unionByName(once.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return keep_rows(docs, contamination.find_contamination(docs, jobs.read(spark, folder, "benchmark")).where("n_hit > 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put kinds in place of personal data, and count the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens and ids."""
    return bpe.encode_texts(docs, jobs.tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
