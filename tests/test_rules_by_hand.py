"""Business rules on a few rows with results worked out by hand."""

from datetime import date

from subflow.operators import rules

COLUMNS = (
    "subscriber_id string, partner_id string, plan_type string, acquisition_channel string, country string, "
    "acquisition_date date, conversion_date date, churn_date date, monthly_amount double, is_converted boolean"
)


def subscribers(spark, *rows):
    return spark.createDataFrame([("s", "p", *r, 9.0, True) for r in rows], COLUMNS)


def test_churn_risk(spark):
    start, today = date(2024, 11, 2), date(2024, 12, 31)  # 60 days and 1 day before 2025-01-01
    rows = [
        ("monthly", "direct", "FR", start), ("monthly", "direct", None, today), ("semiannual", "direct", "FR", start),
        ("annual", "referral", "FR", None), ("monthly", "paid_social", "BE", date(2020, 1, 1)),
    ]
    found = rules.churn_risk(subscribers(spark, *((*r, start, None) for r in rows)), date(2025, 1, 1)).collect()
    assert [r.churn_risk for r in found] == [0.1536, 0.088, None, None, 0.85]
    assert [r.months for r in found][:4] == [2.0, 1.0, 2.0, None]


def test_billing_schedule(spark):
    start = date(2024, 1, 1)
    rows = [(plan, "direct", "FR", start, start, end) for plan, end in (("monthly", date(2024, 3, 1)), ("semiannual", None), ("other", None))]
    found = rules.billing_schedule(subscribers(spark, *rows), date(2025, 1, 1)).collect()
    by_plan = {p: [r.charge_date for r in found if r.plan_type == p] for p in ("monthly", "semiannual", "other")}
    assert by_plan["monthly"] == [start, date(2024, 1, 31), date(2024, 3, 1)]
    assert by_plan["semiannual"] == [start, date(2024, 7, 1), date(2024, 12, 30)]
    assert by_plan["other"] == [start, date(2024, 12, 31)]
