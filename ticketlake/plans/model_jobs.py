"""Named model and estimation jobs: classifiers, escalation risk, clusters, sketches."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import models, text
from ticketlake.operators.lifecycle import interaction_metrics
from ticketlake.plans.common import model
from ticketlake.session import shared_dir, stored_names

CATEGORY_MODEL = "category_classifier"
CATEGORY_LOGISTIC = "category_logistic"


def labelled_tickets(m) -> DataFrame:
    """Latest deliveries whose filed category resolves to a tree category."""
    return (
        m.latest.select("ticket_id", "subject", "body")
        .join(m.categories.select("ticket_id", F.col("category_name").alias("label")), "ticket_id")
        .filter(F.col("label").isNotNull())
    )


def is_validation(c: F.Column) -> F.Column:
    """Deterministic hold-out: one ticket in five."""
    return (c % 5) == 0


def model_root(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "models")


def train_category_classifiers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare three category classifiers on validation tickets; save the best."""
    m = model(spark, raw_dir)
    labelled = models.term_counts(labelled_tickets(m)).cache()
    train = labelled.filter(~is_validation(F.col("ticket_id")))
    valid = labelled.filter(is_validation(F.col("ticket_id")))
    scores, fitted = models.compare_candidates(train, valid)
    best = max(range(len(scores)), key=lambda i: (scores[i][1], -i))
    models.save_versioned(fitted[scores[best][0]], model_root(spark), CATEGORY_MODEL)
    # The review flow scores with probabilities, which only the logistic model has.
    models.save_versioned(fitted["logistic_regression"], model_root(spark), CATEGORY_LOGISTIC)
    labelled.unpersist()
    rows = [(name, f1, i == best) for i, (name, f1) in enumerate(scores)]
    return spark.createDataFrame(rows, "model string, weighted_f1 double, selected boolean")


def latest_model_path(spark: SparkSession, name: str = CATEGORY_MODEL) -> str | None:
    """Newest saved version of a model, if any."""
    root = os.path.join(model_root(spark), name)
    versions = sorted(v for v in stored_names(spark, root) if v.startswith("v"))
    return os.path.join(root, versions[-1]) if versions else None


def category_model(spark: SparkSession, m) -> PipelineModel:
    """Logistic category model fitted on every labelled ticket."""
    return models.fit_text_classifier(labelled_tickets(m), "logistic_regression")


def classify_with_review(spark: SparkSession, raw_dir: str, threshold: float = 0.6) -> DataFrame:
    """Score every ticket with the logistic model; low confidence goes to review."""
    m = model(spark, raw_dir)
    fitted = category_model(spark, m)
    return models.classify_with_review(fitted, m.latest.select("ticket_id", "subject", "body"), threshold)


ESCALATION_CATEGORICAL = ["priority_name", "source", "segment_name", "language_code"]
ESCALATION_NUMERIC = ["sentiment", "word_count_subject", "word_count_body"]


def escalation_features(m) -> DataFrame:
    """Fields known at creation, with the escalation label, per latest delivery."""
    esc = interaction_metrics(m.tables.interactions).select("ticket_id", "escalated_flag")
    base = m.latest.select("ticket_id", "source", "subject", "body")
    return (
        base.join(m.priorities.select("ticket_id", "priority_name"), "ticket_id", "left")
        .join(m.sla.select("ticket_id", "segment_name"), "ticket_id", "left")
        .join(m.languages.select("ticket_id", "language_code"), "ticket_id", "left")
        .join(m.sentiments.select("ticket_id", F.col("sentiment_score").cast("double").alias("sentiment")),
              "ticket_id", "left")
        .join(text.word_counts(base).select("ticket_id", F.col("word_count_subject").cast("double"),
                                            F.col("word_count_body").cast("double")), "ticket_id", "left")
        .join(esc, "ticket_id", "left")
        .withColumn("label", F.coalesce(F.col("escalated_flag"), F.lit(False)).cast("double"))
        .drop("subject", "body", "escalated_flag")
    )


def predict_escalation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Escalation probability of each ticket from fields known at creation."""
    m = model(spark, raw_dir)
    data = escalation_features(m).cache()
    train = models.class_weights(data.filter(~is_validation(F.col("ticket_id"))))
    fitted = models.escalation_pipeline(ESCALATION_CATEGORICAL, ESCALATION_NUMERIC).fit(train)
    scored = fitted.transform(data)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select("ticket_id", p1.alias("escalation_probability"), (p1 >= 0.5).alias("at_risk"))


def cluster_tickets(spark: SparkSession, raw_dir: str, k: int = 8) -> DataFrame:
    """k clusters of tickets by their text."""
    m = model(spark, raw_dir)
    docs = m.latest.filter(F.col("body").isNotNull()).select("ticket_id", "subject", "body")
    return models.cluster_texts(docs, k)


def approx_distinct_submitters(spark: SparkSession, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct submitter emails per creation day (HyperLogLog++)."""
    m = model(spark, raw_dir)
    joined = m.state.select("ticket_id", F.to_date("created_at").alias("created_date")).join(
        m.submitters.select("ticket_id", "email"), "ticket_id"
    )
    return joined.groupBy("created_date").agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("approx_submitters")
    )


def resolution_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile resolution minutes per priority."""
    m = model(spark, raw_dir)
    joined = m.durations.select("ticket_id", "resolution_minutes").filter(
        F.col("resolution_minutes").isNotNull()
    ).join(m.priorities.select("ticket_id", "priority_name"), "ticket_id")
    q = F.percentile_approx(F.col("resolution_minutes").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("priority_name").agg(F.count("*").alias("tickets"), q.alias("_q")).select(
        "priority_name", "tickets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
