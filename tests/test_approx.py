"""Sketch-based reports against exact brute force."""

import math

import pandas as pd

from subflow import jobs
from subflow.operators import gold
from subflow.jobs import Inputs


def rank_ok(values: list[float], v: float, f: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= (f - 0.01) * n and above >= (1 - f - 0.01) * n


def test_ltv_quantiles_rank_error(spark, sf001):
    src = Inputs(spark, sf001)
    joined = (
        src.subscribers.where("is_converted").select("subscriber_id", "acquisition_channel")
        .join(gold.subscriber_ltv(src.transactions), "subscriber_id")
        .where("lifetime_revenue IS NOT NULL").toPandas()
    )
    got = jobs.approx_ltv_quantiles_by_channel(spark, sf001).toPandas()
    for _, row in got.iterrows():
        ch = row["acquisition_channel"]
        vals = joined[joined.acquisition_channel.isna()] if ch is None else joined[joined.acquisition_channel == ch]
        values = list(vals.lifetime_revenue)
        assert row["subscribers"] == vals.subscriber_id.nunique()
        for col, f in [("p25_ltv", 0.25), ("p50_ltv", 0.5), ("p75_ltv", 0.75), ("p90_ltv", 0.9)]:
            assert rank_ok(values, row[col], f), (ch, col)


def test_monthly_payers_within_five_percent(spark, sf001):
    src = Inputs(spark, sf001)
    exact = (
        src.transactions.where("revenue > 0")
        .selectExpr("trunc(transaction_date, 'month') AS month", "partner_id", "subscriber_id")
        .distinct().groupBy("month", "partner_id").count().toPandas()
    )
    got = jobs.approx_monthly_payers(spark, sf001).toPandas()
    merged = exact.merge(got, on=["month", "partner_id"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.approx_payers - merged["count"]).abs() <= 0.05 * merged["count"]).all()


def test_open_rate_cuts(spark, sf001):
    rates = list(jobs.engagement_quartiles(spark, sf001).where("open_rate IS NOT NULL").toPandas().open_rate)
    got = jobs.approx_open_rate_quartile_cuts(spark, sf001).first()
    assert got["population"] == len(rates)
    for col, f in [("q25_open_rate", 0.25), ("q50_open_rate", 0.5), ("q75_open_rate", 0.75)]:
        assert rank_ok(rates, got[col], f)


def test_heavy_recipients_bounds(spark, sf001):
    raw = Inputs(spark, sf001).raw("email_events_raw").toPandas()
    n = len(raw)
    counts = raw.subscriber_id.value_counts()
    got = jobs.approx_heavy_recipients(spark, sf001).toPandas().set_index("subscriber_id")
    for sid, c in counts.items():
        if c >= 0.01 * n:
            assert sid in got.index
    for sid, row in got.iterrows():
        assert counts[sid] >= (0.01 - 0.001) * n
        assert abs(row.approx_emails - counts[sid]) <= 0.001 * n
        assert math.isclose(row.share, row.approx_emails / n)
    assert isinstance(got, pd.DataFrame)
