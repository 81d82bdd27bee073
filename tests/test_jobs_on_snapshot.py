"""Job-level laws on the smallest shipped snapshot (and a mid-sized one for models)."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ticketlake.operators import models
from ticketlake.operators.loading import Warehouse
from ticketlake.plans import dimension_jobs, intake_jobs, model_jobs, reports
from ticketlake.plans.common import model


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_assignment_laws(spark, mid_dir):
    m = model(spark, mid_dir)
    out = intake_jobs.assign_agents(spark, mid_dir)
    agents = {r.agent_code: r for r in m.tables.agents.collect()}
    rows = out.collect()
    assert len(rows) == len({r.ticket_id for r in rows})
    for r in rows:
        if r.agent_code is not None:
            assert agents[r.agent_code].is_active and agents[r.agent_code].team == r.team
    before = {r.agent_code: r["count"] for r in m.state.filter(F.col("status").isin("New", "In Progress"))
              .filter(F.col("agent_code").isNotNull()).groupBy("agent_code").count().collect()}
    after = dict(before)
    for r in rows:
        if r.agent_code:
            after[r.agent_code] = after.get(r.agent_code, 0) + 1
    for team in {r.team for r in rows if r.agent_code}:
        members = [a for a in agents.values() if a.is_active and a.team == team]
        loads = [after.get(a.agent_code, 0) for a in members]
        gained = [after.get(a.agent_code, 0) - before.get(a.agent_code, 0) for a in members]
        receivers = [ld for ld, g in zip(loads, gained) if g > 0]
        assert max(receivers) - min(loads) <= 1


def test_business_minutes_never_exceed_elapsed(spark, small_dir):
    rows = intake_jobs.business_time(spark, small_dir).collect()
    assert rows
    assert all(r.business_minutes <= max(r.elapsed_minutes, 0) for r in rows)


def test_classifiers_beat_the_majority_baseline(spark, mid_dir):
    rows = {r.model: r for r in model_jobs.train_category_classifiers(spark, mid_dir).collect()}
    assert sum(r.selected for r in rows.values()) == 1
    best = next(r for r in rows.values() if r.selected)
    m = model(spark, mid_dir)
    labelled = model_jobs.labelled_tickets(m)
    train = labelled.filter(~model_jobs.is_validation(F.col("ticket_id")))
    valid = labelled.filter(model_jobs.is_validation(F.col("ticket_id")))
    assert best.weighted_f1 >= 0.7
    assert best.weighted_f1 > models.baseline_f1(train, valid)
    assert model_jobs.latest_model_path(spark, model_jobs.CATEGORY_LOGISTIC) is not None


def test_review_threshold_and_held_out_accuracy(spark, mid_dir):
    m = model(spark, mid_dir)
    labelled = model_jobs.labelled_tickets(m)
    train = labelled.filter(~model_jobs.is_validation(F.col("ticket_id")))
    valid = labelled.filter(model_jobs.is_validation(F.col("ticket_id")))
    fitted = models.fit_text_classifier(train, "logistic_regression")
    scored = models.classify_with_review(fitted, valid, 0.6).join(valid.select("ticket_id", "label"), "ticket_id")
    rows = scored.collect()
    assert all(0 < r.confidence <= 1 for r in rows)
    assert all((r.final_category == r.predicted_category) == (r.confidence >= 0.6) for r in rows)
    kept = [r for r in rows if r.final_category != models.REVIEW_LABEL]
    assert sum(r.final_category == r.label for r in kept) >= 0.7 * len(kept)


def test_escalation_model_ranks_held_out_tickets(spark, mid_dir):
    m = model(spark, mid_dir)
    data = model_jobs.escalation_features(m)
    train = models.class_weights(data.filter(~model_jobs.is_validation(F.col("ticket_id"))))
    fitted = models.escalation_pipeline(model_jobs.ESCALATION_CATEGORICAL, model_jobs.ESCALATION_NUMERIC).fit(train)
    valid = fitted.transform(data.filter(model_jobs.is_validation(F.col("ticket_id"))))
    assert models.roc_auc(valid) >= 0.6
    out = model_jobs.predict_escalation(spark, mid_dir).collect()
    assert all(0.0 <= r.escalation_probability <= 1.0 and r.at_risk == (r.escalation_probability >= 0.5) for r in out)


def test_clusters_use_every_id(spark, small_dir):
    rows = model_jobs.cluster_tickets(spark, small_dir).collect()
    assert {r.cluster for r in rows} == set(range(8))


def test_report_plans_push_filters_and_avoid_cartesian_products(spark, small_dir):
    df = reports.segment_sla(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    feed = model(spark, small_dir).tables.ticket_feed.filter(F.col("source") == "api").select("ticket_id")
    scan = feed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,api)]" in scan
    assert "ReadSchema: struct<ticket_id:bigint,source:string>" in scan


def test_scd2_job_has_one_current_version_per_user(spark, small_dir):
    rows = dimension_jobs.customer_scd2(spark, small_dir).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for versions in by_user.values():
        versions.sort(key=lambda r: r.version)
        assert sum(v.is_current for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
    assert os.environ.get("TEST_DATA_DIR")
