"""Recurring revenue: its monthly movement, the parts of the reported monthly
revenue, and a forecast of charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.functions import COUNT, money, money_sum, month_start, parse_date, parse_number, round_half_away
from subflow.functions.sql import sql_date, sql_money_sum, sql_number, sql_round
from subflow.operators.gold import MRR_MONTHLY_SQL, subscriber_names
from subflow.operators.joins import join_null_safe, small_side
from subflow.operators.lifecycle import survival_steps
from subflow.operators.rules import INTERVAL_SQL, billing_interval
from subflow.operators.silver import SILVER_CTES, clean_transactions

MONTH_DAYS = 30
FORECAST_MONTHS = 12


def _total(amount: Column) -> Column:
    """Rounded sum of ``amount``, 0.0 over no values."""
    return round_half_away(F.coalesce(money_sum(amount), F.lit(0.0)), 2)


def typed_plan_changes(raw: DataFrame) -> DataFrame:
    """One typed row per change of plan or price; copies are dropped."""
    return raw.select(
        "change_id", "subscriber_id", parse_date("changed_on").alias("day"),
        F.col("new_plan").alias("plan_type"), parse_number("new_amount").alias("amount"),
    ).dropDuplicates(["change_id"])


def _with_monthly_value(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Adds ``value``, the amount per 30 days; NULL if the plan is not in the
    catalog or there is no amount."""
    days = small_side(plans.select(F.col("plan_type").alias("_plan"), "billing_days"))
    joined = rows.join(days, F.lower(F.trim("plan_type")) == F.col("_plan"), "left")
    value = F.col("amount") * F.lit(float(MONTH_DAYS)) / F.col("billing_days")
    return joined.withColumn("value", value).drop("_plan", "billing_days", "plan_type", "amount")


def mrr_movement_monthly(
    current: DataFrame, changes: DataFrame, plans: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """New, expansion, contraction and churned recurring revenue per month.

    A subscriber starts at the value of its plan at conversion, takes the value
    of each later change and loses the last one at churn.  Months without an
    event have no row.
    """
    base = current.where(
        F.col("conversion_date").isNotNull()
        & (F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("conversion_date")))
    ).select("subscriber_id", "conversion_date", "churn_date", "plan_type", F.col("monthly_amount").alias("amount"))
    starts = _with_monthly_value(base, plans).select(
        "subscriber_id", F.lit("1 new").alias("event"), F.col("conversion_date").alias("day"),
        F.lit(None).cast("string").alias("change_id"), F.coalesce("value", F.lit(0.0)).alias("value"),
    )
    moves = (
        _with_monthly_value(typed_plan_changes(changes), plans)
        .where(F.col("value").isNotNull())
        .join(base.select("subscriber_id", "conversion_date", "churn_date"), "subscriber_id")
        .where((F.col("day") >= F.col("conversion_date")) & (F.col("churn_date").isNull() | (F.col("day") <= F.col("churn_date"))))
        .select("subscriber_id", F.lit("2 change").alias("event"), "day", "change_id", "value")
    )
    ends = base.where(F.col("churn_date").isNotNull()).select(
        "subscriber_id", F.lit("3 churn").alias("event"), F.col("churn_date").alias("day"),
        F.lit(None).cast("string").alias("change_id"), F.lit(0.0).alias("value"),
    )
    in_order = Window.partitionBy("subscriber_id").orderBy("event", "day", "change_id")
    step = F.col("value") - F.lag("value", 1, 0.0).over(in_order)
    steps = (
        starts.unionByName(moves).unionByName(ends)
        .where(F.col("day") < F.lit(as_of))
        .select("event", month_start("day").alias("month"), step.alias("step"))
    )
    event, step = F.col("event"), F.col("step")
    parts = {
        "new_mrr": F.when(event == "1 new", step),
        "expansion_mrr": F.when((event == "2 change") & (step > 0), step),
        "contraction_mrr": F.when((event == "2 change") & (step < 0), -step),
        "churned_mrr": F.when(event == "3 churn", -step),
    }
    monthly = steps.groupBy("month").agg(
        *[_total(part).alias(name) for name, part in parts.items()],
        F.coalesce(F.sum(money("step")), F.lit(0)).alias("_net"),
    )
    # One row per month is left, so the running total fits one task.
    closing = F.sum("_net").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(
        "month", *parts,
        round_half_away(F.col("_net").cast("double"), 2).alias("net_mrr"),
        round_half_away(closing.cast("double"), 2).alias("closing_mrr"),
    )


def mrr_reconciliation_monthly(tx_raw: DataFrame, subs: DataFrame) -> DataFrame:
    """Reported monthly revenue per partner, split into what several partner
    names of a payer add, repeated rows, unconfirmed and confirmed payments.

    Equal rows are counted first, so a repeated payment travels once.
    """
    copies = tx_raw.groupBy(*tx_raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    paid = clean_transactions(copies, extra=["_copies"]).where(F.col("revenue") > 0)
    revenue, surplus = money("revenue"), (F.col("_copies") - 1).cast(COUNT)
    confirmed = F.coalesce(F.lower(F.trim("status")) == "success", F.lit(False))
    per_payer = paid.groupBy(month_start("transaction_date").alias("month"), "partner_id", "subscriber_id").agg(
        F.sum(revenue * surplus).alias("_repeated"),
        F.sum(F.when(~confirmed, revenue)).alias("_unconfirmed"),
        F.sum(F.when(confirmed, revenue)).alias("_confirmed"),
    )
    zero = F.lit(0).cast("decimal(28,10)")
    repeated, unconfirmed, sure = (F.coalesce(money(c), zero) for c in ("_repeated", "_unconfirmed", "_confirmed"))
    total = money(repeated + unconfirmed + sure)
    names = F.coalesce("name_count", F.lit(1))
    return (
        per_payer.join(subscriber_names(subs).select("subscriber_id", "name_count"), "subscriber_id", "left")
        .groupBy("month", "partner_id")
        .agg(
            F.sum(total * names.cast(COUNT)).cast("double").alias("reported_mrr"),
            _total(total * (names - 1).cast(COUNT)).alias("name_fan_out"),
            _total(repeated).alias("repeated_rows"),
            _total(unconfirmed).alias("unconfirmed"),
            _total(sure).alias("confirmed"),
        )
    )


def revenue_forecast_monthly(current: DataFrame, as_of: date = AS_OF, months: int = FORECAST_MONTHS) -> DataFrame:
    """Charges of today's subscribers in the coming months, plain and weighted
    by the chance that the subscriber is still there.

    Subscribers of one partner, plan and conversion day share their charge
    dates and chances, so they are added up before the dates are laid out.
    """
    active = F.col("is_converted") & F.col("churn_date").isNull() & (F.col("conversion_date") <= F.lit(as_of))
    groups = current.where(active).groupBy("partner_id", "plan_type", "conversion_date").agg(
        F.count(F.lit(1)).alias("subscribers"), F.coalesce(money_sum("monthly_amount"), F.lit(0.0)).alias("amount")
    )
    step = billing_interval(F.col("plan_type"))
    age = F.datediff(F.lit(as_of), "conversion_date")
    last = F.datediff(F.date_sub(F.add_months(F.lit(as_of), months), 1), "conversion_date")
    first_charge, last_charge = F.ceil(age / step).cast("int"), F.floor(last / step).cast("int")
    charges = (
        groups.where(first_charge <= last_charge)
        .withColumn("k", F.explode(F.sequence(first_charge, last_charge)))
        .select("partner_id", "plan_type", "conversion_date", "subscribers", "amount",
                age.alias("age"), (F.col("k") * step).alias("tenure"))
    )
    # The curve steps down on churn days; every other day keeps the last value.
    days = charges.select("plan_type", F.explode(F.array("age", "tenure")).alias("day")).distinct()
    steps = survival_steps(current, as_of).where(F.col("e") > 0).select("plan_type", F.col("dur").alias("day"), "factor")
    so_far = Window.partitionBy("plan_type").orderBy("day")
    gone = F.max(F.col("factor") <= 0).over(so_far)
    log = F.sum(F.when(F.col("factor") > 0, F.log("factor"))).over(so_far)
    curve = (
        days.unionByName(steps, allowMissingColumns=True)
        .select("plan_type", "day", F.when(gone, 0.0).otherwise(F.exp(F.coalesce(log, F.lit(0.0)))).alias("survival"))
        .distinct()
    )
    then = curve.select("plan_type", F.col("day").alias("tenure"), F.col("survival").alias("_then"))
    now = curve.select("plan_type", F.col("day").alias("age"), F.col("survival").alias("_now"))
    weighted = join_null_safe(join_null_safe(charges, then, ["plan_type", "tenure"]), now, ["plan_type", "age"])
    return weighted.groupBy(
        month_start(F.date_add("conversion_date", F.col("tenure"))).alias("month"), "partner_id"
    ).agg(
        F.sum("subscribers").alias("charges"),
        _total(F.col("amount")).alias("scheduled_amount"),
        _total(F.col("amount") * F.col("_then") / F.col("_now")).alias("expected_amount"),
    )


# --- The same reports as DuckDB SQL over the raw views.

_AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"


def _sql_total(x: str) -> str:
    return sql_round(f"coalesce({sql_money_sum(x)}, 0)", 2)


def _sql_value(plan: str, amount: str) -> str:
    return f"(SELECT {amount} * 30.0 / billing_days FROM plan_catalog c WHERE c.plan_type = lower(trim({plan})))"


MRR_MOVEMENT_MONTHLY_SQL = SILVER_CTES + f"""
, base AS (
  SELECT *, coalesce({_sql_value('s.plan_type', 's.monthly_amount')}, 0) AS start_value FROM current_subscribers s
  WHERE conversion_date IS NOT NULL AND NOT coalesce(churn_date < conversion_date, false))
, changes AS (
  SELECT DISTINCT p.change_id, p.subscriber_id, {sql_date('p.changed_on')} AS day,
    {_sql_value('p.new_plan', sql_number('p.new_amount'))} AS value
  FROM plan_changes p)
, kept AS (
  SELECT x.* FROM changes x JOIN base b USING (subscriber_id)
  WHERE x.value IS NOT NULL AND x.day >= b.conversion_date AND x.day <= coalesce(b.churn_date, DATE '9999-12-31'))
, levels AS (
  SELECT k.day, k.value, coalesce(lag(k.value) OVER (PARTITION BY subscriber_id ORDER BY k.day, k.change_id), b.start_value) AS before
  FROM kept k JOIN base b USING (subscriber_id))
, moves AS (
  SELECT conversion_date AS day, start_value AS n, 0 AS e, 0 AS c, 0 AS x FROM base
  UNION ALL SELECT day, 0, greatest(value - before, 0), greatest(before - value, 0), 0 FROM levels
  UNION ALL SELECT churn_date, 0, 0, 0, coalesce((SELECT arg_max(k.value, (k.day, k.change_id)) FROM kept k
    WHERE k.subscriber_id = b.subscriber_id), start_value) FROM base b WHERE churn_date IS NOT NULL)
, monthly AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, {_sql_total('n')} AS new_mrr, {_sql_total('e')} AS expansion_mrr,
    {_sql_total('c')} AS contraction_mrr, {_sql_total('x')} AS churned_mrr, {sql_money_sum('n + e - c - x')} AS net
  FROM moves WHERE day < {_AS_OF_SQL} GROUP BY 1)
SELECT month, new_mrr, expansion_mrr, contraction_mrr, churned_mrr, {sql_round('net', 2)} AS net_mrr,
  {sql_round('sum(net) OVER (ORDER BY month)', 2)} AS closing_mrr
FROM monthly"""

MRR_RECONCILIATION_MONTHLY_SQL = f"""
WITH reported AS ({MRR_MONTHLY_SQL})
, numbered AS (SELECT *, row_number() OVER (PARTITION BY t) AS copy FROM transactions_raw t)
, paid AS (
  SELECT CAST(date_trunc('month', {sql_date('transaction_date')}) AS DATE) AS month, partner_id, copy,
    coalesce(lower(trim(status)) = 'success', false) AS sure, {sql_number('amount')} AS revenue
  FROM numbered WHERE NOT coalesce(lower(status) = 'failed', false) AND {sql_number('amount')} > 0)
, parts AS (
  SELECT month, partner_id, {sql_money_sum('revenue')} AS once,
    {_sql_total('CASE WHEN copy > 1 THEN revenue END')} AS repeated_rows,
    {_sql_total('CASE WHEN copy = 1 AND NOT sure THEN revenue END')} AS unconfirmed,
    {_sql_total('CASE WHEN copy = 1 AND sure THEN revenue END')} AS confirmed
  FROM paid GROUP BY 1, 2)
SELECT r.month, r.partner_id, r.mrr AS reported_mrr, {sql_round('r.mrr - p.once', 2)} AS name_fan_out,
  p.repeated_rows, p.unconfirmed, p.confirmed
FROM reported r JOIN parts p ON r.month IS NOT DISTINCT FROM p.month AND r.partner_id IS NOT DISTINCT FROM p.partner_id"""

REVENUE_FORECAST_MONTHLY_SQL = SILVER_CTES + f"""
, tenures AS (
  SELECT plan_type, datediff('day', conversion_date, coalesce(churn_date, {_AS_OF_SQL})) AS dur, churn_date IS NOT NULL AS ev
  FROM current_subscribers WHERE is_converted AND conversion_date IS NOT NULL)
, risk AS (
  SELECT plan_type, dur, count(*) FILTER (WHERE ev) AS e,
    sum(count(*)) OVER (PARTITION BY plan_type ORDER BY dur DESC) AS n
  FROM tenures WHERE dur >= 0 GROUP BY 1, 2)
, charges AS (
  SELECT partner_id, plan_type, monthly_amount, datediff('day', conversion_date, {_AS_OF_SQL}) AS age,
    k * {INTERVAL_SQL} AS tenure, CAST(conversion_date + CAST(k * {INTERVAL_SQL} AS INTEGER) AS DATE) AS day
  FROM (SELECT *, unnest(generate_series(0, CAST(floor((datediff('day', conversion_date, {_AS_OF_SQL}) + 400) / {INTERVAL_SQL}) AS BIGINT))) AS k
    FROM current_subscribers WHERE is_converted AND churn_date IS NULL AND conversion_date <= {_AS_OF_SQL}))
, due AS (SELECT * FROM charges WHERE day >= {_AS_OF_SQL} AND day < {_AS_OF_SQL} + INTERVAL {FORECAST_MONTHS} MONTH)
, chances AS (
  SELECT d.plan_type, d.age, d.tenure, coalesce((SELECT product(1.0 - r.e / r.n) FROM risk r
    WHERE r.plan_type IS NOT DISTINCT FROM d.plan_type AND r.dur > d.age AND r.dur <= d.tenure), 1.0) AS chance
  FROM (SELECT DISTINCT plan_type, age, tenure FROM due) d)
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, d.partner_id, CAST(count(*) AS BIGINT) AS charges,
  {_sql_total('d.monthly_amount')} AS scheduled_amount, {_sql_total('d.monthly_amount * c.chance')} AS expected_amount
FROM due d JOIN chances c ON d.plan_type IS NOT DISTINCT FROM c.plan_type AND d.age = c.age AND d.tenure = c.tenure
GROUP BY 1, 2"""
