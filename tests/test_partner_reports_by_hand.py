"""Base, churn and payment reports on three made-up subscribers, worked out by hand."""

from datetime import date

import pytest

from subflow.operators import lifecycle, partners, quality
from tests.helpers import text_frame
from tests.test_reports_by_hand import states

AS_OF = date(2024, 5, 1)
JAN, FEB, MAR, APR = (date(2024, m, 1) for m in range(1, 5))


@pytest.fixture(scope="module")
def people(spark):
    common = {"plan_type": "monthly", "acquisition_channel": "direct"}
    return states(
        spark,
        common | {"subscriber_id": "a", "acquisition_date": JAN, "conversion_date": date(2024, 1, 5), "churn_date": date(2024, 3, 10), "churn_reason": " Price "},
        common | {"subscriber_id": "b", "acquisition_date": JAN, "conversion_date": date(2024, 1, 31)},
        common | {"subscriber_id": "c", "acquisition_date": date(2024, 2, 8), "conversion_date": date(2024, 2, 10), "churn_date": date(2024, 2, 20), "churn_reason": "Trop cher"},
    )


@pytest.fixture(scope="module")
def payments_made(spark):
    rows = [
        ("a", date(2024, 1, 5), 10.0, False, False, "card"), ("a", date(2024, 2, 5), 0.0, True, False, "card"),
        ("a", date(2024, 2, 8), 10.0, False, True, "card"), ("b", date(2024, 2, 9), 20.0, False, False, "sepa"),
        ("b", MAR, -5.0, False, False, "sepa"),
    ]
    columns = "subscriber_id string, transaction_date date, revenue double, is_failed boolean, is_retry boolean, payment_method string"
    return spark.createDataFrame(rows, columns).selectExpr("*", "'P1' as partner_id", "'monthly' as plan_type")


@pytest.fixture(scope="module")
def mails(spark):
    rows = [("P1", "a", date(2024, 1, 10), True, False), ("P1", "a", date(2024, 1, 11), None, True), ("P1", "a", date(2024, 1, 12), None, True)]
    return spark.createDataFrame(rows, "partner_id string, subscriber_id string, sent_date date, opened boolean, unsubscribed boolean")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_base_and_cohorts(people):
    assert found(lifecycle.active_base_monthly(people, AS_OF)) == [("P1", JAN, 2, 0, 2), ("P1", FEB, 1, 1, 2), ("P1", MAR, 0, 1, 1), ("P1", APR, 0, 0, 1)]
    assert found(lifecycle.cohort_retention(people, AS_OF)) == [
        (JAN, 0, 2, 2, 100.0), (JAN, 1, 2, 2, 100.0), (JAN, 2, 2, 1, 50.0), (JAN, 3, 2, 1, 50.0),
        (FEB, 0, 1, 0, 0.0), (FEB, 1, 1, 0, 0.0), (FEB, 2, 1, 0, 0.0),
    ]


def test_reasons_and_lags(people):
    assert found(lifecycle.churn_reason_mix(people)) == [("monthly", "other", 1, 50.0), ("monthly", "price", 1, 50.0)]
    assert found(lifecycle.conversion_lag_by_channel(people)) == [("direct", 3, 12.0, 4.0, 66.67)]


def test_partner_report(spark, people, payments_made, mails):
    catalog = spark.createDataFrame([("P1", "One"), ("P2", "Two")], "partner_id string, partner_name string")
    assert found(partners.partner_monthly_report(people, people, payments_made, mails, catalog, AS_OF)) == [
        ("P1", JAN, "One", 2, 0, 2, None, 10.0, None, 0.0, 100.0), ("P1", FEB, "One", 1, 1, 2, 50.0, 30.0, 200.0, 33.33, None),
        ("P1", MAR, "One", 0, 1, 1, 50.0, 0.0, -100.0, 0.0, None), ("P1", APR, "One", 0, 0, 1, 0.0, 0.0, None, None, None),
    ]


def test_key_health(spark):
    rows = [("1", "x", None), ("1", "x", None), ("1", "x", ""), ("2", "a:b", "c"), (None, "y", "z"), (None, "y", "z"), ("3", "1", "2")]
    raw = text_frame(spark, ["id", "p", "q"], rows)
    # Seven rows, three ids; one id repeats and disagrees; two rows are copies of others.
    assert found(quality.key_health(raw, "t", "id")) == [("t", 7, 3, 1, 2, 1)]
