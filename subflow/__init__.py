"""Subscription analytics on Spark.

Raw CRM, payment and e-mail exports are landed as text (bronze), typed
row by row (silver) and aggregated into revenue, churn, lifetime-value and
engagement tables (gold) and KPIs.  Every operator is a ``DataFrame ->
DataFrame`` function built from Spark's own expressions, so Catalyst
prunes columns, pushes filters into the Parquet scans and plans partial
aggregation before each shuffle.
"""

__version__ = "0.1.0"
