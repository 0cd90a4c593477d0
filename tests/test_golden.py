"""Hand-worked results on a five-subscriber fixture with dirty values."""

import datetime as dt

import pytest

from subflow.operators import gold, kpis, rules, silver
from tests.helpers import csv_frame

# Made-up rows for the test, with deliberately bad values (an unparseable
# conversion date and amount, an upper-case status, a 30 February).
SUBSCRIBERS = """
subscriber_id,partner_id,partner_name,acquisition_channel,acquisition_date,conversion_date,plan_type,monthly_amount,status,churn_date,churn_reason,country
S1,P001,Alpha,referral,2024-01-01,2024-01-05,monthly,9.9,churned,2024-03-05,price,FR
S2,P001,Alpha,referral,2024-01-02,2024-01-10,quarterly,24.9,active,,,BE
S3,P002,Beta,direct,2024-01-03,2024-01-15,annual,79.9,active,,,FR
S4,P002,Beta,direct,2024-01-04,,,0.0,lead,,,CH
S5,P001,Alpha,paid_social,2024-01-05,not-a-date,monthly,abc,churned,2024-02-20,content,FR
"""
TRANSACTIONS = """
transaction_id,subscriber_id,partner_id,transaction_date,amount,status,payment_method,plan_type,is_retry
T1,S1,P001,2024-01-05,9.9,success,card,monthly,False
T2,S1,P001,2024-02-04,9.9,failed,card,monthly,False
T3,S1,P001,2024-02-07,9.9,success,card,monthly,True
T4,S2,P001,2024-01-10,24.9,success,sepa,quarterly,False
T5,S3,P002,2024-01-15,79.9,FAILED,paypal,annual,False
T6,S9,P002,2024-02-01,10.0,pending,card,monthly,False
"""
EMAILS = """
event_id,subscriber_id,partner_id,sent_date,email_type,opened,clicked,unsubscribed
E1,S1,P001,2024-01-06,welcome,False,False,False
E2,S1,P001,2024-01-20,upsell,1,False,True
E3,S2,P001,2024-01-11,welcome,TRUE,True,False
E4,S2,P001,2024-01-21,upsell,False,False,False
E5,S3,P002,2024-01-16,welcome,True,False,False
E6,S4,P002,2024-01-05,welcome,False,True,False
E7,S5,P001,2024-01-06,welcome,True,False,False
E8,S5,P001,2024-01-13,upsell,False,False,False
E9,S5,P001,2024-01-20,upsell,False,False,False
E10,S5,P001,2024-02-30,upsell,,,
"""


@pytest.fixture(scope="module")
def fixture(spark):
    subs = silver.clean_subscribers(csv_frame(spark, SUBSCRIBERS), "T")
    tx = silver.clean_transactions(csv_frame(spark, TRANSACTIONS), "T")
    emails = silver.clean_email_events(csv_frame(spark, EMAILS), "T")
    return subs, tx, emails


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_mrr_monthly(fixture):
    subs, tx, _ = fixture
    assert rows(gold.mrr_monthly(tx, subs), "month", "partner_id") == [
        (dt.date(2024, 1, 1), "P001", "Alpha", 2, 34.8, 17.4),
        (dt.date(2024, 2, 1), "P001", "Alpha", 1, 9.9, 9.9),
        (dt.date(2024, 2, 1), "P002", None, 1, 10.0, 10.0),
    ]


def test_churn_by_segment(fixture):
    subs, _, _ = fixture
    assert rows(gold.churn_by_segment(subs), "segment") == [
        ("basic", "monthly", 2, 2, 100.0, 9.9),
        ("premium", "annual", 1, 0, 0.0, 79.9),
        ("standard", "quarterly", 1, 0, 0.0, 24.9),
    ]


def test_ltv_by_channel(fixture):
    subs, tx, _ = fixture
    assert rows(gold.ltv_by_channel(subs, gold.subscriber_ltv(tx)), "acquisition_channel") == [
        ("direct", 1, 0.0, 0.0, 0.0, 0.0),
        ("referral", 2, 22.35, 22.35, 24.9, 19.8),
    ]


def test_email_churn_correlation(fixture):
    subs, _, emails = fixture
    quartiles = gold.engagement_quartiles(subs, gold.email_stats(emails))
    got = rows(gold.email_churn_correlation(quartiles).drop("engagement_tier"), "open_rate_quartile")
    assert got == [
        (1, 1, 0.0, 0.0, 0.0, 2.0, 1, 100.0),
        (2, 1, 33.33, 0.0, 0.25, 4.0, 1, 100.0),
        (3, 1, 50.0, 50.0, 1.0, 2.0, 0, 0.0),
        (4, 1, 100.0, 0.0, 1.0, 1.0, 0, 0.0),
    ]


def test_kpis(fixture):
    subs, tx, emails = fixture
    mrr = gold.mrr_monthly(tx, subs)
    assert rows(kpis.segment_distribution(subs), "segment") == [("basic", 3), ("premium", 1), ("standard", 1)]
    assert kpis.avg_engagement(emails).first()[0] == 0.6
    assert kpis.payment_failure_rate(tx).first()[0] == 33.33
    assert kpis.total_revenue(mrr).first()[0] == 54.7
    assert tuple(kpis.latest_month_mrr(mrr).first()) == (dt.date(2024, 2, 1), 19.9)
    assert tuple(kpis.global_churn(gold.churn_by_segment(subs)).first()) == (4, 2, 50.0)
    ltv = gold.ltv_by_channel(subs, gold.subscriber_ltv(tx))
    assert tuple(kpis.best_ltv_channel(ltv).first()) == ("referral", 22.35, 2)
    corr = gold.email_churn_correlation(gold.engagement_quartiles(subs, gold.email_stats(emails)))
    assert tuple(kpis.engagement_churn_gap(corr).first()) == (100.0, 0.0, 100.0)
    assert rows(kpis.top_partners(mrr), "partner_rank") == [(1, "Alpha", 44.7), (2, None, 10.0)]
    summary = kpis.executive_summary(mrr, gold.churn_by_segment(subs), ltv, corr).first()
    assert summary["latest_month_label"] == "Feb 2024"
    assert summary["total_revenue"] == 54.7


def test_empty_input_gives_null_kpis(spark, fixture):
    subs, tx, emails = fixture
    none = subs.limit(0), tx.limit(0), emails.limit(0)
    mrr = gold.mrr_monthly(none[1], none[0])
    churn = gold.churn_by_segment(none[0])
    ltv = gold.ltv_by_channel(none[0], gold.subscriber_ltv(none[1]))
    corr = gold.email_churn_correlation(gold.engagement_quartiles(none[0], gold.email_stats(none[2])))
    summary = kpis.executive_summary(mrr, churn, ltv, corr).collect()
    assert len(summary) == 1 and all(v is None for v in summary[0])
    assert kpis.latest_month_mrr(mrr).count() == 0


def test_rules(fixture):
    subs, tx, _ = fixture
    schedule = rules.billing_schedule(subs, dt.date(2024, 4, 9))
    got = rows(schedule.select("subscriber_id", "charge_date"), "subscriber_id", "charge_date")
    assert got == [
        ("S1", dt.date(2024, 1, 5)), ("S1", dt.date(2024, 2, 4)), ("S1", dt.date(2024, 3, 5)),
        ("S2", dt.date(2024, 1, 10)), ("S2", dt.date(2024, 4, 9)),
        ("S3", dt.date(2024, 1, 15)),
    ]
    retries = rows(rules.retry_schedule(tx).select("subscriber_id", "transaction_date"), "subscriber_id")
    assert retries == [("S1", dt.date(2024, 2, 7)), ("S3", dt.date(2024, 1, 18))]


def test_status_profile(spark):
    profile = rules.status_profile(csv_frame(spark, SUBSCRIBERS), csv_frame(spark, TRANSACTIONS)).first()
    assert tuple(profile) == (1, 2, 2, 0, 6, 44.7)
