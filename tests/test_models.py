"""Text models: every term counts, solvers run until they converge, and the best one is worth using."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from functools import reduce
from operator import add

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ticketlake.operators import models
from ticketlake.plans import model_jobs
from ticketlake.plans.common import model


def test_every_term_counts(spark):
    rows = spark.range(0, 270_000, 1000).select(
        F.transform(F.sequence("id", F.col("id") + 999), lambda n: n.cast("string")).alias("tokens")
    )
    counted = models.feature_pipeline().getStages()[0].transform(rows).collect()
    assert [row.hashed.values.sum() for row in counted] == [1000] * 270


def test_solvers_stop_by_convergence(spark):
    rng = random.Random(1)
    rows = [(float(n % 3), Vectors.dense([rng.gauss(0, 1) + (n % 3) * (k == 0) for k in range(40)])) for n in range(300)]
    train = spark.createDataFrame(rows, ["label_index", "features"]).coalesce(1).cache()
    for name, solvers in (("logistic_regression", 1), ("linear_svc", 3)):
        steps = models.solver_steps(models.fit_reported(models.candidate(name), train))
        assert len(steps) == solvers
        assert all(0 < n < models.MAX_STEPS for n in steps)


def test_training_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def text(number):
        read.add(1)
        return ("printer jams", "login fails", "invoice wrong")[number % 3] + " today" * (number % 2)

    rows = spark.range(60).select(
        F.lit("Ticket").alias("subject"), F.udf(text, "string").asNondeterministic()("id").alias("body"), (F.col("id") % 3).cast("string").alias("label")
    )
    models.fit_text_classifier(rows)
    assert read.value == 60


def test_large_training_data_keep_few_copies(spark):
    assert [models.candidate("linear_svc", number).getParallelism() for number in (0, 1000, 10**8)] == [8, 8, 1]


def test_a_fit_out_of_steps_is_reported(spark, monkeypatch, caplog):
    monkeypatch.setattr(models, "MAX_STEPS", 2)
    rows = [(float(n % 2), Vectors.dense([n % 2 + n % 7 / 5, n % 5])) for n in range(60)]
    models.fit_reported(models.candidate("logistic_regression"), spark.createDataFrame(rows, ["label_index", "features"]))
    assert "did not converge" in caplog.text


def test_clusters_settle_whatever_the_order_of_sums(spark):
    rng = random.Random(2)
    points = [[rng.gauss(5 * (n % 3), 1) / 7 for _ in range(20)] for n in range(600)]
    rows = spark.createDataFrame([(n, Vectors.dense(point)) for n, point in enumerate(points)], ["n", "features"])
    estimator = models.clusterer(3, seed=7)
    # Sums in another order differ by about 1e-16 in each place; one of 600 points moves a centre by far more.
    shuffled = [[reduce(add, (p[i] for p in order)) / len(order) for i in range(20)] for order in (points, points[::-1])]
    assert 0 < math.dist(*shuffled) < estimator.getTol() < 1e-6
    fitted = estimator.fit(rows)
    assert fitted.summary.numIter < models.MAX_STEPS
    groups = defaultdict(list)
    for row in fitted.transform(rows).collect():
        groups[row.cluster].append(points[row.n])
    means = {c: [sum(column) / len(members) for column in zip(*members, strict=True)] for c, members in groups.items()}
    for c, members in groups.items():
        assert all(math.dist(p, means[c]) <= min(math.dist(p, mean) for mean in means.values()) + 1e-6 for p in members)


def test_the_best_classifier_beats_guessing(spark, mid_dir):
    m = model(spark, mid_dir)
    labelled = model_jobs.labelled_tickets(m)
    held_out = model_jobs.is_validation(F.col("ticket_id"))
    guess = models.baseline_f1(labelled.filter(~held_out), labelled.filter(held_out))
    rows = model_jobs.train_category_classifiers(spark, mid_dir).collect()
    best = [row for row in rows if row.selected]
    assert len(rows) == 3 and len(best) == 1
    assert best[0].weighted_f1 == max(row.weighted_f1 for row in rows) > max(guess, 0.7)
