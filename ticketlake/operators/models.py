"""Text and risk models on Spark MLlib.

All classifiers share one TF-IDF feature space, fitted on training rows
only. Terms are hashed into a bounded number of features, so no vocabulary is
kept; features that are the same in all training rows are left out, which keeps
models of small corpora small. Solvers stop when a step improves their loss by
less than a documented share; a fit that runs out of steps before is reported.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    OneVsRest,
    OneVsRestModel,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    IndexToString,
    Normalizer,
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import letter_tokens
from ticketlake.operators.text import text_of

REVIEW_LABEL = "Other / Review"
CANDIDATES = ["logistic_regression", "linear_svc", "naive_bayes"]
#: Features that terms are hashed into. Solvers hold one weight per class and used feature.
FEATURES = 1 << 18
#: A solver has converged when a step improves its loss by less than this share; it may take at most `MAX_STEPS`.
#: The hinge loss of vector machines has kinks, near which steps get ever smaller, so it stops earlier.
TOLERANCE, HINGE_TOLERANCE = 1e-3, 1e-2
MAX_STEPS = 500
#: Cluster centres that move less than this stand still. Executors add up a centre's tickets in changing order, so its
#: last digits never settle; one ticket that changes sides moves the centre of a billion others further than this.
STILL = 1e-9
#: Training rows per task: each step of a solver is a job, so small data should not be spread thin.
ROWS_PER_TASK = 20_000
#: Training rows that vector machines fitted side by side may hold together, as each keeps a copy of its own. Machines of
#: few rows share the executors; one with many rows keeps all of them busy.
ROWS_AT_ONCE = 4_000_000

log = logging.getLogger(__name__)


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``: letter tokens of subject and body."""
    return df.withColumn("tokens", letter_tokens(text_of("subject", "body")))


def feature_pipeline() -> Pipeline:
    """Tokens to L2-normalised TF-IDF ``features``."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=FEATURES),
        VarianceThresholdSelector(featuresCol="hashed", outputCol="tf", varianceThreshold=0.0),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ])


def candidate(name: str, number: int = 0):
    """Untrained classifier of a candidate name for a number of training rows, reading features and label_index."""
    columns = {"featuresCol": "features", "labelCol": "label_index"}
    if name == "logistic_regression":
        return LogisticRegression(maxIter=MAX_STEPS, tol=TOLERANCE, regParam=0.001, **columns)
    if name == "linear_svc":
        machine = LinearSVC(maxIter=MAX_STEPS, tol=HINGE_TOLERANCE, regParam=0.001, **columns)
        return OneVsRest(classifier=machine, parallelism=min(max(ROWS_AT_ONCE // max(number, 1), 1), 8), **columns)
    if name == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=0.1, **columns)
    raise ValueError(name)


def term_counts(labelled: DataFrame) -> DataFrame:
    """Labelled tickets with counts of their hashed terms in place of their text, which is then read only once."""
    return feature_pipeline().getStages()[0].transform(with_tokens(labelled)).drop("subject", "body", "tokens")


def packed(rows: DataFrame, number: int) -> DataFrame:
    """Rows in as many partitions as their number asks for, at most as many as now."""
    return rows.coalesce(max(-(-number // ROWS_PER_TASK), 1))


def solver_steps(model) -> list[int]:
    """Steps that each solver of a fitted classifier took; a model in closed form took none."""
    if isinstance(model, OneVsRestModel):
        return [steps for binary in model.models for steps in solver_steps(binary)]
    if isinstance(model, LinearSVCModel):
        return [model.summary().totalIterations]
    return [model.summary.totalIterations] if isinstance(model, LogisticRegressionModel) else []


def fit_reported(classifier, train: DataFrame):
    """Fit a classifier and report if one of its solvers ran out of steps."""
    model = classifier.fit(train)
    if any(steps >= MAX_STEPS for steps in solver_steps(model)):
        log.warning("%s did not converge within %d steps", type(classifier).__name__, MAX_STEPS)
    return model


def learn_features(counted: DataFrame) -> tuple[StringIndexerModel, list[Transformer]]:
    """Label numbers and feature stages, fitted on the term counts of training rows."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip").fit(counted)
    hashing, *learned = feature_pipeline().getStages()
    return indexer, [hashing, *Pipeline(stages=learned).fit(counted).stages]


def featured(counted: DataFrame, indexer: StringIndexerModel, stages: list[Transformer]) -> DataFrame:
    """Features and label number of counted rows."""
    return PipelineModel(stages=stages[1:]).transform(indexer.transform(counted)).select("features", "label_index")


def scoring_pipeline(stages: list[Transformer], classifier: Transformer, indexer: StringIndexerModel) -> PipelineModel:
    """Pipeline from tokens to the name of the predicted label."""
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(stages=[*stages, classifier, to_name])


def fit_text_classifier(train: DataFrame, name: str = "logistic_regression") -> PipelineModel:
    """Scoring pipeline (features, classifier, label names) fitted on labelled rows."""
    stored = term_counts(train.filter(F.col("label").isNotNull())).cache()
    number = stored.count()
    counted = packed(stored, number)
    indexer, stages = learn_features(counted)
    rows = featured(counted, indexer, stages).cache()
    classifier = fit_reported(candidate(name, number), rows)
    rows.unpersist()
    stored.unpersist()
    return scoring_pipeline(stages, classifier, indexer)


def compare_candidates(train: DataFrame, valid: DataFrame) -> tuple[list[tuple[str, float]], dict[str, PipelineModel]]:
    """Weighted F1 of each candidate on validation rows, with the fitted models; rows come as `term_counts`.

    The feature stages are fitted once on the training rows and shared.
    """
    number = train.count()
    counted = packed(train, number)
    indexer, stages = learn_features(counted)
    unseen_kept = indexer.copy({indexer.handleInvalid: "keep"})  # labels missing in training count as errors
    train_f, valid_f = featured(counted, indexer, stages).cache(), featured(packed(valid, number), unseen_kept, stages).cache()
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", metricName="weightedFMeasure")
    scores, models = [], {}
    for name in CANDIDATES:
        clf_model = fit_reported(candidate(name, number), train_f)
        f1 = evaluator.evaluate(clf_model.transform(valid_f)) if valid_f.take(1) else 0.0
        scores.append((name, float(f1)))
        models[name] = scoring_pipeline(stages, clf_model, indexer)
    train_f.unpersist()
    valid_f.unpersist()
    return scores, models


def baseline_f1(train: DataFrame, valid: DataFrame) -> float:
    """Weighted F1 of always predicting the most frequent training label."""
    top = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
    if top is None:
        return 0.0
    n = valid.count()
    hits = valid.filter(F.col("label") == top["label"]).count()
    if n == 0 or hits == 0:
        return 0.0
    # Precision of the constant guess is hits / n, recall for that class is 1.
    precision = hits / n
    return (hits / n) * (2 * precision / (precision + 1.0))


def save_versioned(model: PipelineModel, root: str, name: str) -> str:
    """Save a model under ``root/name/v<UTC timestamp>`` and return the path."""
    version = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f")
    path = os.path.join(root, name, version)
    model.write().save(path)
    return path


def classify_with_review(model: PipelineModel, tickets: DataFrame, threshold: float = 0.6, kept: tuple[str, ...] = ()) -> DataFrame:
    """Predicted class, its probability, and the review fallback below threshold, with the `kept` columns of the tickets."""
    scored = model.transform(with_tokens(tickets))
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(
        "ticket_id",
        *kept,
        F.col("predicted_label").alias("predicted_category"),
        confidence.alias("confidence"),
    ).withColumn(
        "final_category",
        F.when(F.col("confidence") >= threshold, F.col("predicted_category")).otherwise(F.lit(REVIEW_LABEL)),
    )


def escalation_pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    """One-hot categorical and raw numeric features into a weighted logistic model."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=MAX_STEPS,
                            tol=TOLERANCE, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def class_weights(train: DataFrame) -> DataFrame:
    """Balance classes: each class's rows weigh n / (2 * class count)."""
    counts = train.groupBy("label").agg(F.count("*").alias("_n"))
    total = train.count()
    return train.join(F.broadcast(counts), "label").withColumn(
        "weight", F.lit(float(total)) / (F.lit(2.0) * F.col("_n"))
    ).drop("_n")


def roc_auc(scored: DataFrame) -> float:
    """Area under ROC of ``probability`` against ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def clusterer(k: int, seed: int) -> KMeans:
    """Untrained k-means that runs until no ticket changes sides."""
    return KMeans(k=k, seed=seed, maxIter=MAX_STEPS, tol=STILL, featuresCol="features", predictionCol="cluster")


def cluster_texts(docs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """(ticket_id, cluster) by k-means on L2-normalised TF-IDF, run to a fixed point.

    The iterations stop only when centres no longer move,
    so every ticket sits with its nearest cluster mean. Distances are exact:
    every term has a feature of its own, and a centre holds all of them.
    """
    tokens = with_tokens(docs).select("ticket_id", "tokens")
    feats = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="tf", minDF=1.0, vocabSize=(1 << 31) - 1),
        *feature_pipeline().getStages()[2:],
    ]).fit(tokens)
    data = feats.transform(tokens).select("ticket_id", "features").cache()
    fitted = clusterer(k, seed).fit(data)
    if fitted.summary.numIter >= MAX_STEPS:
        log.warning("clusters still changed after %d steps", MAX_STEPS)
    return fitted.transform(data).select("ticket_id", F.col("cluster").cast("int"))
