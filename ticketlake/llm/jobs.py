"""Jobs over the corpus tables `documents`, `labels`, `benchmark` and `pages` of one folder.

Each job applies one operator of this package to a whole table with production settings and returns one row per
input row, with digests in place of long values.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    bpe,
    contamination,
    language_model,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    toxicity,
    warc,
    whitening,
)
from ticketlake.llm.tasks import fold

TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as counts and SHA-256 digests."""
    tokenizer = tokenizer_json()
    encoded = bpe.encode_texts(read(spark, folder, "documents"), tokenizer)
    decoded = bpe.decode_ids(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside a benchmark window, and the items found in it."""
    found = contamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; every fifth of the labels, by id, is held out of the fit."""
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), fold("doc_id", 5) != 0)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; every fourth of the labels, by id, is held out of the fit."""
    scored = quality_classifier.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), fold("doc_id", 4) != 2)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether it fails the fixed limits, and whether the weighed votes keep it."""
    judged = quality_rules.judge_quality(read(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("good") >= 0.5)).alias("kept"), "good",
    )


def score_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by word frequencies and by the latent-state model.

    Every fifth of the documents, by id, is held out of both.
    """
    scored, tokens = language_model.score_language(read(spark, folder, "documents"), fold("doc_id", 5) != 1)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"), "score",
    )


def group_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, by shared runs of four words; the smallest id of a group is kept."""
    grouped = near_duplicates.group_near_duplicates(read(spark, folder, "documents"), length=4, least=0.8)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the spans that patterns decide, and all spans."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = found.withColumn("sure", F.filter("spans", lambda s: s["sure"]))
    counts = [F.expr(f"cast(size(filter(sure.kind, kind -> kind = '{kind}')) as long) n_{kind}") for kind in secret_scan.KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(text("sure").cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Longest periodic run of every document, and digests of all its runs and of the text without repeats."""
    found = periodic_runs.find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).select("*", "longest.length", (-F.col("longest.back")).alias("start"), (-F.col("longest.short")).alias("period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("folded").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 directions of greatest variance, each scaled to variance 1."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the spans that patterns decide, and all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    sure = F.filter("spans", lambda s: s["sure"])
    number = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(number(kind) for kind in personal_data.KINDS),
        F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to seekable WARC bundles and read all records back."""
    pages = read(spark, folder, "pages")
    return warc.read_records(warc.write_bundles(pages, warc.archive_folder(pages), least=0)).drop("payload")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to a shard of at most 64 MiB of text; what the files hold, with the size of each shard."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    written = sharding.write_shards(read(spark, folder, "documents")).select("doc_id", size.alias("n_bytes"), "shard")
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")
