"""Early churn warning: snapshots by hand, no view of the future, useful scores."""

from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from subflow import jobs
from subflow.operators import rules, warning
from tests.test_reports_by_hand import states

DAY = date(2024, 10, 1)


def test_snapshots_rest_on_what_was_known(spark):
    """Snapshots lie at 1 October, 3 July and 4 April; the subscribers are made up."""
    people = states(
        spark,
        {"subscriber_id": "stays", "conversion_date": date(2024, 4, 4), "plan_type": "monthly", "acquisition_channel": "organic_search", "country": "FR"},
        {"subscriber_id": "left", "conversion_date": date(2024, 1, 1), "churn_date": date(2024, 9, 30)},
        {"subscriber_id": "leaves later", "conversion_date": date(2024, 9, 30), "churn_date": DAY},
        {"subscriber_id": "new", "conversion_date": DAY}, {"subscriber_id": "undated"},
    )
    mails = spark.createDataFrame(
        [("stays", DAY, 2), ("stays", date(2024, 9, 30), 0), ("stays", date(2024, 7, 2), 1), ("left", None, 2)],
        "subscriber_id string, sent_date date, engagement_score int",
    )
    paid = spark.createDataFrame(
        [("left", date(2024, 7, 3), True), ("left", date(2024, 7, 2), None), ("left", date(2024, 4, 3), True), ("left", date(2024, 4, 3), False)],
        "subscriber_id string, transaction_date date, is_failed boolean",
    )
    found = warning.churn_snapshots(people, mails, paid, DAY, periods=2).drop("log_hazard", "partner_id")
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, "leaves later", None, "0", "no e-mail", "none"), (0, "stays", None, "2", "none", "none"),
        (1, "left", 1.0, "2", "no e-mail", "paid"), (1, "stays", 0.0, "1", "much", "none"),
        (2, "left", 0.0, "1", "no e-mail", "failed"),
    ]


def test_scores_after_rows_were_observed(spark):
    """The snapshots are made up."""
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    known = spark.createDataFrame(
        [(1.0, -3.0, "0", "none", "failed"), (0.0, -4.0, "1", "much", "paid")] * 5,
        "label double, log_hazard double, tenure string, engagement string, payments string",
    )
    scores = [r.churn_score for r in warning.warning_scores(warning.fit_warning(known), known).orderBy("label").collect()]
    assert scores[0] < 0.5 < scores[-1]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return jobs.Inputs(spark, sf001)


@pytest.fixture(scope="module")
def scores(spark, sf001):
    return jobs.churn_early_warning(spark, sf001, DAY).cache()


def test_later_events_change_no_score(inputs, scores):
    day = F.lit(DAY)
    known = inputs.current.where(F.col("conversion_date") < day).withColumn("churn_date", F.when(F.col("churn_date") < day, F.col("churn_date")))
    mails, paid = inputs.emails.where(F.col("sent_date") < day), inputs.transactions.where(F.col("transaction_date") < day)
    again = warning.churn_early_warning(warning.churn_snapshots(known, mails, paid, DAY)).withColumnRenamed("churn_score", "again")
    joined = scores.join(again, ["subscriber_id", "partner_id"])
    assert joined.count() == scores.count() == again.count() > 1000
    assert joined.agg(F.max(F.abs(F.col("churn_score") - F.col("again")))).first()[0] < 0.001


def test_scores_foretell_who_leaves(inputs, scores):
    hazard = rules.monthly_hazard(F.col("plan_type"), F.col("acquisition_channel"), F.col("country"))
    left = F.coalesce(F.col("churn_date") < F.date_add(F.lit(DAY), 90), F.lit(False)).cast("double")
    judged = scores.join(inputs.current.select("subscriber_id", left.alias("label"), F.coalesce(hazard, F.lit(0.02)).alias("hazard")), "subscriber_id")

    def area(column):
        return BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(judged)

    assert area("churn_score") >= area("hazard") - 0.01
    mean, share = judged.agg(F.avg("churn_score"), F.avg("label")).first()
    assert abs(mean - share) <= 0.25 * share
