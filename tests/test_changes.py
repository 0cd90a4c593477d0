"""Changed figures of hand-made gold tables."""

from datetime import date

from subflow.operators.changes import changed_figures


def tables(spark, revenue, quartile_churn):
    return {
        "gold_mrr_monthly": spark.createDataFrame(revenue, "month date, partner_id string, partner_name string, active_subscribers long, mrr double"),
        "gold_churn_by_segment": spark.createDataFrame([("basic", None, 4, 25.0)], "segment string, plan_type string, churned_count long, churn_rate_pct double"),
        "gold_ltv_by_channel": spark.createDataFrame([(None, 5.0)], "acquisition_channel string, avg_ltv double"),
        "gold_email_churn_correlation": spark.createDataFrame([(1, quartile_churn, 7)], "open_rate_quartile long, churned_count long, subscribers long"),
    }


def test_figures_that_moved_appeared_or_went(spark):
    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    before = tables(spark, [(jan, "P1", "One", 2, 10.0), (jan, "P2", "Two", 1, None)], 3)
    after = tables(spark, [(jan, "P1", "ONE", 2, 12.5), (jan, "P2", "Two", 1, None), (feb, "P1", "One", 1, 4.0004)], 5)
    found = sorted(tuple(r) for r in changed_figures(before, after).collect())
    assert found == [
        ("gold_mrr_monthly", "2024-01-01", "P1", "mrr", 10.0, 12.5),
        ("gold_mrr_monthly", "2024-02-01", "P1", "active_subscribers", None, 1.0),
        ("gold_mrr_monthly", "2024-02-01", "P1", "mrr", None, 4.0),
    ]
    assert changed_figures(before, before).isEmpty()
