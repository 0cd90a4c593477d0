"""Churn models against a brute-force fit and a simple baseline."""

import numpy as np
import pandas as pd
from pyspark.sql import Observation
from pyspark.sql import functions as F

from subflow import jobs
from subflow.operators import current
from subflow.operators.silver import SILVER_CTES
from tests.oracle import duck


def poisson_fit(x: np.ndarray, y: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Newton's method for a log-link Poisson regression without intercept."""
    beta = np.zeros(x.shape[1])
    beta[: 3] = np.log(y.sum() / np.exp(offset).sum())
    for _ in range(100):
        mu = np.exp(x @ beta + offset)
        step = np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_hazard_matches_brute_force(spark, sf001):
    cells = duck(sf001, SILVER_CTES + """
        SELECT plan_type AS plan, coalesce(acquisition_channel, 'unknown') AS channel,
          CASE WHEN country = 'FR' THEN 'FR' ELSE 'other' END AS country,
          sum(CASE WHEN churn_date IS NOT NULL THEN 1 ELSE 0 END) AS events,
          sum(datediff('day', conversion_date, coalesce(churn_date, DATE '2025-01-01')) / 30.0) AS exposure
        FROM current_subscribers
        WHERE is_converted AND conversion_date IS NOT NULL AND plan_type IN ('monthly', 'quarterly', 'annual')
          AND datediff('day', conversion_date, coalesce(churn_date, DATE '2025-01-01')) > 0
        GROUP BY 1, 2, 3""")
    plans = sorted(cells.plan.unique())
    channels = sorted(set(cells.channel) - {"organic_search"})
    x = np.column_stack(
        [(cells.plan == p).astype(float) for p in plans]
        + [(cells.channel == c).astype(float) for c in channels]
        + [(cells.country == "other").astype(float)]
    )
    beta = poisson_fit(x, cells.events.to_numpy(float), np.log(cells.exposure.to_numpy(float)))
    want = dict(zip([("plan", p) for p in plans] + [("channel", c) for c in channels] + [("country", "other")], np.exp(beta)))
    got = {(r["factor"], r["level"]): r["value"] for r in jobs.churn_hazard_calibration(spark, sf001).collect()}
    assert got[("channel", "organic_search")] == 1.0 and got[("country", "FR")] == 1.0
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-6 * max(1.0, value), key


def auc(score: pd.Series, label: pd.Series) -> float:
    ranks = score.rank()
    pos = label == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_beats_open_rate_on_holdout(spark, sf001):
    scored = jobs.churn_propensity_model(spark, sf001).toPandas()
    src = jobs.Inputs(spark, sf001)
    labels = current.subscriber_upsert(src.raw("subscribers_raw")).selectExpr(
        "subscriber_id", "CAST(churn_date IS NOT NULL AS INT) AS label"
    ).toPandas()
    stats = jobs.email_stats(spark, sf001).select("subscriber_id", "open_rate").toPandas()
    data = scored.merge(labels, on="subscriber_id").merge(stats, on="subscriber_id")
    hold = data[data.is_holdout]
    assert hold.subscriber_id.str[-1].isin(["0", "5"]).all()
    assert ((data.churn_score >= 0) & (data.churn_score <= 1)).all()
    assert scored.subscriber_id.is_unique
    baseline = auc(1 - hold.open_rate.fillna(0), hold.label)
    assert auc(hold.churn_score, hold.label) >= baseline - 0.01


def test_propensity_after_rows_were_observed(spark, odd):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    scores = jobs.churn_propensity_model(spark, odd).agg(F.min("churn_score"), F.max("churn_score")).first()
    assert 0 <= scores[0] < scores[1] <= 1
