"""Statistical models of churn, fitted with Spark ML.

The hazard model is a Poisson regression whose likelihood depends only on
events and exposure per (plan, channel, country) cell, so the subscriber
base is first reduced to those few cells by an aggregation and the fit
runs on the cells.  The propensity model is a logistic regression trained
with Spark's distributed optimiser on every non-holdout subscriber.
"""

from __future__ import annotations

import math
import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.defaults import AS_OF
from subflow.session import checkpoint_dir

HAZARD_PLANS = ["monthly", "quarterly", "annual"]
REFERENCE_CHANNEL = "organic_search"
HOME_COUNTRY = "FR"


def stored_model(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """``model`` stored in the checkpoint folder and read back.

    A freshly fitted regression holds on to its training summary and so to the
    session, which Spark cannot send to tasks once the session has observed the
    rows of a query.  The stored one holds its coefficients only.
    """
    path = f"{checkpoint_dir(spark)}/models/{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def _exposure_cells(current: DataFrame, as_of: date) -> DataFrame:
    end = F.coalesce(F.col("churn_date"), F.lit(as_of))
    rows = (
        current.where(
            F.col("is_converted")
            & F.col("conversion_date").isNotNull()
            & F.col("plan_type").isin(*HAZARD_PLANS)
        )
        .select(
            F.col("plan_type").alias("plan"),
            F.coalesce(F.col("acquisition_channel"), F.lit("unknown")).alias("channel"),
            F.when(F.col("country") == HOME_COUNTRY, F.lit(HOME_COUNTRY)).otherwise(F.lit("other")).alias("country"),
            (F.datediff(end, "conversion_date") / F.lit(30.0)).alias("exposure"),
            F.col("churn_date").isNotNull().cast("long").alias("event"),
        )
        .where(F.col("exposure") > 0)
    )
    return rows.groupBy("plan", "channel", "country").agg(
        F.sum("event").cast("double").alias("events"),
        F.sum("exposure").alias("exposure"),
        F.count(F.lit(1)).alias("subscribers"),
    )


def churn_hazard_calibration(current: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Maximum-likelihood hazard = base[plan] * channel factor * country
    factor for events over exposure months, with organic_search and the
    home country as reference levels (factor 1)."""
    # At most (plans x channels x 2) rows: one task fits them without
    # scheduling a wave of empty tasks per optimiser iteration.
    counted = _exposure_cells(current, as_of)
    levels = counted.collect()
    cells = current.sparkSession.createDataFrame(levels, counted.schema).coalesce(1)
    plans = sorted({r["plan"] for r in levels})
    channels = sorted({r["channel"] for r in levels} - {REFERENCE_CHANNEL})
    countries = sorted({r["country"] for r in levels} - {HOME_COUNTRY})
    terms = (
        [("plan", p, F.col("plan") == p) for p in plans]
        + [("channel", c, F.col("channel") == c) for c in channels]
        + [("country", c, F.col("country") == c) for c in countries]
    )
    design = cells.select(
        "events",
        F.log("exposure").alias("offset"),
        *[cond.cast("double").alias(f"_x{i}") for i, (_, _, cond) in enumerate(terms)],
    )
    features = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(terms))], outputCol="features")
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", fitIntercept=False, offsetCol="offset",
        labelCol="events", featuresCol="features", maxIter=100, tol=1e-10,
    )
    model = glm.fit(features.transform(design))
    values = {(f, lvl): math.exp(b) for (f, lvl, _), b in zip(terms, model.coefficients.toArray())}
    values[("channel", REFERENCE_CHANNEL)] = 1.0
    values[("country", HOME_COUNTRY)] = 1.0
    coef = cells.sparkSession.createDataFrame(
        [(f, lvl, v) for (f, lvl), v in values.items()],
        T.StructType([
            T.StructField("factor", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]),
    )
    per_level = (
        cells.select(
            F.explode(
                F.array(
                    F.struct(F.lit("plan").alias("factor"), F.col("plan").alias("level")),
                    F.struct(F.lit("channel").alias("factor"), F.col("channel").alias("level")),
                    F.struct(F.lit("country").alias("factor"), F.col("country").alias("level")),
                )
            ).alias("k"),
            "subscribers",
            "events",
        )
        .groupBy(F.col("k.factor").alias("factor"), F.col("k.level").alias("level"))
        .agg(
            F.sum("subscribers").cast("long").alias("subscribers"),
            F.sum("events").cast("long").alias("events"),
        )
    )
    return per_level.join(coef, ["factor", "level"], "inner").select(
        "factor", "level", "value", "subscribers", "events"
    )


CATEGORICAL = ["plan_type", "acquisition_channel", "country_code", "segment"]
NUMERIC = [
    "monthly_amount", "open_rate", "click_rate", "avg_engagement_score",
    "log_emails", "tenure_months", "conversion_lag",
]


def propensity_features(current: DataFrame, stats: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Population (converted subscribers with e-mail history), label and
    features.  Nothing derived from status or churn is used."""
    sid = F.col("subscriber_id")
    return (
        current.where(F.col("is_converted"))
        .join(stats, "subscriber_id", "inner")
        .select(
            "subscriber_id",
            F.substring(sid, -1, 1).isin("0", "5").alias("is_holdout"),
            F.col("churn_date").isNotNull().cast("double").alias("label"),
            F.coalesce(F.col("plan_type"), F.lit("none")).alias("plan_type"),
            F.coalesce(F.col("acquisition_channel"), F.lit("none")).alias("acquisition_channel"),
            F.coalesce(F.upper(F.trim(F.col("country"))), F.lit("none")).alias("country_code"),
            F.col("segment"),
            F.coalesce(F.col("monthly_amount"), F.lit(0.0)).alias("monthly_amount"),
            F.coalesce(F.col("open_rate"), F.lit(0.0)).alias("open_rate"),
            F.coalesce(F.col("click_rate"), F.lit(0.0)).alias("click_rate"),
            F.coalesce(F.col("avg_engagement_score"), F.lit(0.0)).alias("avg_engagement_score"),
            F.log1p(F.col("emails_received").cast("double")).alias("log_emails"),
            F.coalesce(F.datediff(F.lit(as_of), "acquisition_date") / F.lit(30.0), F.lit(0.0)).alias("tenure_months"),
            F.coalesce(F.datediff("conversion_date", "acquisition_date").cast("double"), F.lit(0.0)).alias("conversion_lag"),
        )
    )


def churn_propensity_model(current: DataFrame, stats: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Logistic churn score for every population subscriber, fitted on the
    non-holdout ones (subscriber ids ending in 0 or 5 are held out)."""
    # Every optimiser iteration is a pass over the cached rows; one
    # partition per core keeps each pass a single wave of tasks.  Scoring reads
    # the cached rows too, so they are kept until the session ends.
    cores = current.sparkSession.sparkContext.defaultParallelism
    data = propensity_features(current, stats, as_of).repartition(cores).cache()
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(maxIter=100, tol=1e-4, regParam=0.001, elasticNetParam=0.0, standardization=True)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(data.where(~F.col("is_holdout")))
    scored = stored_model(model, data.sparkSession).transform(data)
    return scored.select(
        "subscriber_id",
        "is_holdout",
        vector_to_array("probability")[1].alias("churn_score"),
    )
