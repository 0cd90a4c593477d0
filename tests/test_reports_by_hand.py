"""Reports on a few made-up rows with results worked out by hand."""

from datetime import date, datetime, timedelta

from subflow.operators import history, lifecycle, payments, recurring
from subflow.operators.current import CURRENT_COLUMNS
from subflow.plans import refresh

TYPES = {"monthly_amount": "double", "is_converted": "boolean", "updated_at": "timestamp"}
SCHEMA = ", ".join(f"{c} {TYPES.get(c, 'date' if c.endswith('_date') else 'string')}" for c in CURRENT_COLUMNS)
AS_OF = date(2025, 1, 1)


def states(spark, *rows):
    """Converted subscribers of partner P1 with the given values."""
    base = dict.fromkeys(CURRENT_COLUMNS) | {"partner_id": "P1", "is_converted": True}
    return spark.createDataFrame([tuple((base | r).values()) for r in rows], SCHEMA)


def test_late_state_parts_two_equal_ones(spark):
    def at(day, plan):
        return {"subscriber_id": "s", "plan_type": plan, "updated_at": datetime(2024, 1, day)}

    first = history.merge_history(None, states(spark, at(1, "monthly"), at(9, "monthly"), at(9, "monthly")))
    assert [(r.valid_from.day, r.valid_to) for r in history.validity_periods(first).collect()] == [(1, None)]
    merged = history.merge_history(first, states(spark, at(5, "annual"), at(1, "monthly")))
    found = history.validity_periods(merged).orderBy("valid_from").collect()
    assert [(r.plan_type, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in found] == [
        ("monthly", 1, 5, False), ("annual", 5, 9, False), ("monthly", 9, None, True),
    ]


def test_revenue_movement(spark):
    people = states(
        spark,
        {"subscriber_id": "a", "plan_type": " Monthly", "monthly_amount": 10.0,
         "conversion_date": date(2024, 1, 5), "churn_date": date(2024, 3, 9)},
        {"subscriber_id": "b", "plan_type": "unknown", "monthly_amount": 10.0, "conversion_date": date(2024, 1, 7)},
    )
    changes = spark.createDataFrame(
        [("2", "a", "2024-02-01", "quarterly", "60"), ("1", "a", "2024-02-01", "monthly", "30"),
         ("1", "a", "2024-02-01", "monthly", "30"), ("3", "a", "2024-03-10", "monthly", "99"), ("4", "b", "n/a", "monthly", "9")],
        "change_id string, subscriber_id string, changed_on string, new_plan string, new_amount string",
    )
    plans = spark.createDataFrame([("monthly", 30), ("quarterly", 90)], "plan_type string, billing_days int")
    found = recurring.mrr_movement_monthly(people, changes, plans, AS_OF).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == [
        (10.0, 0.0, 0.0, 0.0, 10.0, 10.0), (0.0, 20.0, 10.0, 0.0, 10.0, 20.0), (0.0, 0.0, 0.0, 20.0, -20.0, 0.0),
    ]


def test_survival_and_forecast(spark):
    """One of two yearly subscribers left after 100 days; the other is 90 days old."""
    people = states(
        spark,
        {"subscriber_id": "gone", "plan_type": "annual", "conversion_date": date(2024, 1, 1), "churn_date": date(2024, 4, 10)},
        {"subscriber_id": "old", "plan_type": "annual", "conversion_date": date(2024, 1, 1), "monthly_amount": 99.0},
        {"subscriber_id": "new", "plan_type": "annual", "conversion_date": date(2024, 10, 3), "monthly_amount": 50.0},
    )
    curve = {r.horizon_days: (r.at_risk, round(r.survival, 9)) for r in lifecycle.retention_curve_by_plan(people, AS_OF).collect()}
    assert curve == {30: (3, 1.0), 90: (3, 1.0), 180: (1, 0.5), 365: (1, 0.5), 730: (0, 0.5)}
    found = recurring.revenue_forecast_monthly(people, AS_OF).orderBy("month").collect()
    # "old" is charged on 2025-12-31 (its 365th day was 2024-12-31), "new" on 2025-10-03.
    assert [tuple(r) for r in found] == [(date(2025, 10, 1), "P1", 1, 50.0, 25.0), (date(2025, 12, 1), "P1", 1, 99.0, 99.0)]


def test_large_csv_files_split_without_multi_line(spark, tmp_path):
    for name in refresh.RAW_TABLES:
        (tmp_path / name).write_text("id;text\n" + "".join(f"{i};word\n" for i in range(2_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        for found in refresh.read_csv_exports(spark, str(tmp_path), multi_line=False).values():
            assert found.rdd.getNumPartitions() > 1 and found.distinct().count() == 2_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_refresh_without_rows(spark, tmp_path):
    from subflow.operators.silver import REQUIRED_RAW_COLUMNS

    for name, columns in REQUIRED_RAW_COLUMNS.items():
        (tmp_path / name).write_text(";".join(columns) + "\n")
    found = refresh.refresh_from_csv(spark, str(tmp_path), str(tmp_path / "out"), "2025-01-01").collect()
    assert len(found) == 1 and found[0].total_revenue is None


def test_payment_after_every_offset(spark):
    """Every distance between a day and a payment, wherever the blocks of time are cut."""
    start = date(1969, 12, 20)
    rows = [(f"{i}/{gap}", start + timedelta(i), start + timedelta(i + gap)) for i in range(20) for gap in range(-3, 12)]
    table = spark.createDataFrame([*rows, (None, start, start)], "subscriber_id string, day date, transaction_date date")
    for first, last in ((0, 7), (1, 7)):
        found = payments.with_payment_after(table.drop("transaction_date"), "day", table.drop("day"), first, last, "paid").collect()
        assert len(found) == len(rows) + 1
        assert all(r.paid == bool(r.subscriber_id and first <= int(r.subscriber_id.split("/")[1]) <= last) for r in found)
