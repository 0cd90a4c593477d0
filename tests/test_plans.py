"""Physical plans: no Python in any query, narrow silver, pruned scans,
no single-task window over subscriber rows."""

import re

import pytest

from subflow import jobs
from subflow.operators import gold, silver

LAZY_JOBS = [
    "subscriber_ltv", "email_stats", "engagement_quartiles", "segment_distribution", "avg_engagement",
    "payment_failure_rate", "total_revenue", "latest_month_mrr", "global_churn", "best_ltv_channel",
    "engagement_churn_gap", "top_partners", "executive_summary", "enrich_catalog", "lifecycle_status",
    "churn_risk", "billing_schedule", "retry_schedule", "status_profile", "churn_reason_mix",
    "churn_by_country", "conversion_lag_by_channel", "active_base_monthly", "cohort_retention",
    "retention_curve_by_plan", "ltv_by_cohort", "engagement_by_status", "revenue_at_risk_by_partner",
    "channel_scorecard", "partner_scorecard", "raw_quality_report", "duplicate_key_report",
    "orphan_references", "partner_name_conflicts", "payments_after_churn", "failure_rate_by_method",
    "retry_recovery", "missed_charges", "billing_vs_collected_monthly", "email_engagement_by_type_month",
    "unsubscribe_rate_by_partner", "approx_ltv_quantiles_by_channel", "approx_monthly_payers",
    "approx_open_rate_quartile_cuts", "approx_heavy_recipients",
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_global_window(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not re.search(r"\bntile\(", plan)


def test_silver_is_narrow(spark, sf001, tmp_path):
    src = jobs.Inputs(spark, sf001)
    for df in (src.subscribers, src.emails, src.transactions):
        plan = plan_text(df)
        assert "Exchange" not in plan and "Sort" not in plan
    split = str(tmp_path / "emails")
    src.raw("email_events_raw").repartition(16).write.parquet(split)
    typed = silver.clean_email_events(spark.read.parquet(split))
    assert "Exchange" not in plan_text(typed)


def test_scans_read_only_needed_columns(spark, sf001):
    src = jobs.Inputs(spark, sf001)
    plan = plan_text(gold.mrr_monthly(src.transactions, src.subscribers))
    assert "payment_method" not in plan and "is_retry" not in plan
    plan = plan_text(gold.email_stats(src.emails))
    assert "email_type" not in plan and "sent_date" not in plan
