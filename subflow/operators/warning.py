"""Early warning of churn: who is likely to leave in the coming 90 days.

History is cut into periods of 90 days counted back from ``as_of``.  A snapshot
shows the subscribers at the start of a period with what the period before it
brought, so every snapshot rests on earlier events only.  The one at ``as_of`` is
scored; those before it, whose outcome is known by then, are learned from.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subflow.operators.models import stored_model
from subflow.operators.rules import monthly_hazard

PERIOD_DAYS = 90
PERIODS = 4
USUAL_HAZARD = 0.02
LONGEST_TENURE = 4

CATEGORIES = ["tenure", "engagement", "payments"]
FEATURES = ["log_hazard", *CATEGORIES]


def _periods_before(day: str, as_of: date) -> Column:
    """0 for the 90 days before ``as_of``, 1 for those before them and so on."""
    return F.floor((F.datediff(F.lit(as_of), day) - 1) / PERIOD_DAYS).cast("int")


def churn_snapshots(current: DataFrame, emails: DataFrame, tx: DataFrame, as_of: date, periods: int = PERIODS) -> DataFrame:
    """The active subscribers at the start of each period; ``snapshot`` 0 is
    ``as_of``, 1 the period before.  ``label`` tells who left within the period,
    NULL for snapshot 0.

    E-mails and payments are added up per subscriber and period first, so a busy
    inbox brings a few rows to the join.
    """
    before = F.lit(as_of)
    engagement = (
        emails.where((F.col("sent_date") < before) & (F.col("sent_date") >= F.date_sub(before, PERIOD_DAYS * (periods + 1))))
        .groupBy("subscriber_id", _periods_before("sent_date", as_of).alias("snapshot"))
        .agg(F.avg("engagement_score").alias("score"))
    )
    failures = (
        tx.where((F.col("transaction_date") < before) & (F.col("transaction_date") >= F.date_sub(before, PERIOD_DAYS * (periods + 1))))
        .groupBy("subscriber_id", _periods_before("transaction_date", as_of).alias("snapshot"))
        .agg(F.max(F.coalesce("is_failed", F.lit(False))).alias("failed"))
    )
    start = F.date_sub(before, F.col("snapshot") * PERIOD_DAYS)
    # A churn from as_of on isn't known yet.
    churned = F.when(F.col("churn_date") < before, F.col("churn_date"))
    left = F.coalesce(churned < F.date_add(start, PERIOD_DAYS), F.lit(False))
    hazard = monthly_hazard(F.col("plan_type"), F.col("acquisition_channel"), F.col("country"))
    return (
        current.withColumn("snapshot", F.explode(F.sequence(F.lit(0), F.lit(periods))))
        .where((F.col("conversion_date") < start) & (churned.isNull() | (churned >= start)))
        .join(engagement, ["subscriber_id", "snapshot"], "left")
        .join(failures, ["subscriber_id", "snapshot"], "left")
        .select(
            "snapshot", "subscriber_id", "partner_id",
            F.when(F.col("snapshot") > 0, left.cast("double")).alias("label"),
            F.log(F.coalesce(hazard, F.lit(USUAL_HAZARD))).alias("log_hazard"),
            F.least(F.lit(LONGEST_TENURE), F.floor(F.datediff(start, "conversion_date") / PERIOD_DAYS)).cast("string").alias("tenure"),
            F.when(F.col("score").isNull(), "no e-mail").when(F.col("score") == 0, "none").when(F.col("score") < 0.5, "some").otherwise("much").alias("engagement"),
            F.when(F.col("failed").isNull(), "none").when(F.col("failed"), "failed").otherwise("paid").alias("payments"),
        )
    )


def fit_warning(snapshots: DataFrame) -> PipelineModel:
    """Logistic regression on labelled snapshots.

    The features take few values, so subscribers are counted per combination and
    each pass of the optimiser reads these counts, whatever the size of the base.
    """
    cells = snapshots.groupBy("label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("subscribers")).repartition(1).cache()
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=["log_hazard", *encoded], outputCol="features"),
        LogisticRegression(weightCol="subscribers", regParam=0.001, maxIter=100, tol=1e-8),
    ]
    model = Pipeline(stages=stages).fit(cells)
    cells.unpersist()
    return stored_model(model, snapshots.sparkSession)


def warning_scores(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with the chance of leaving within the period."""
    return model.transform(snapshots).withColumn("churn_score", vector_to_array("probability")[1])


def warning_quality(snapshots: DataFrame) -> DataFrame:
    """How well a model that never saw the last known period foretells it: area
    under the ROC curve, mean score and the share that left."""
    scored = warning_scores(fit_warning(snapshots.where("snapshot > 1")), snapshots.where("snapshot = 1"))
    area = BinaryClassificationEvaluator(rawPredictionCol="churn_score").evaluate(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("subscribers"), F.lit(area).alias("area_under_roc"),
        F.avg("churn_score").alias("mean_score"), F.avg("label").alias("churned_share"),
    )


def churn_early_warning(snapshots: DataFrame) -> DataFrame:
    """Chance of leaving within 90 days for every subscriber active at ``as_of``."""
    model = fit_warning(snapshots.where("snapshot > 0"))
    return warning_scores(model, snapshots.where("snapshot = 0")).select("subscriber_id", "partner_id", "churn_score")
