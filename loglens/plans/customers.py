"""Customer value: who bought lately, often and for much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized
from loglens.operators.ranking import rows_below
from loglens.plans.records import purchase_records
from loglens.session import scratch_dir
from loglens.sources.delivery import deliver, read_delivery

SCORED = {"recency": "last_bought", "frequency": "purchases", "spend": "amount"}


def customer_values(purchases: DataFrame, levels: int = 5) -> DataFrame:
    """One row per buyer with scores from 1 to ``levels`` for recency, frequency and spend.

    A score says which fifth of all buyers lies below; buyers with equal values score alike.
    """
    buyers = materialized(purchases.groupBy("user_id").agg(
        F.max("sale_date").alias("last_bought"), F.count("*").alias("purchases"),
        F.sum("amount").cast("decimal(18,2)").alias("amount")), "buyers")
    total = buyers.count()
    scored = buyers
    for score, value in SCORED.items():
        below = rows_below(buyers, value).withColumn(score, F.expr(f"CAST(1 + {levels} * below DIV {max(total, 1)} AS INT)"))
        scored = scored.join(below.drop("below"), value)
    return scored.select("user_id", "last_bought", "purchases", "amount", *SCORED)


def customer_value_scores(spark: SparkSession, data_dir: str, target: str | None = None, delivery: str = "customer-values") -> DataFrame:
    """Score every buyer, deliver the scores to the folder ``target`` and return what arrived there."""
    values = customer_values(purchase_records(spark, data_dir))
    target = target or scratch_dir(spark, "deliveries")
    deliver(values, target, delivery)
    return read_delivery(spark, target, delivery, values.schema)


CUSTOMER_VALUE_SCORES_SQL = """
WITH fields AS (SELECT string_split(line, ',') AS p FROM purchase_log),
purchases AS (
  SELECT CAST(p[1] AS DATE) AS sale_date, CAST(p[2] AS DECIMAL(18,2)) AS amount, CAST(p[3] AS BIGINT) AS user_id FROM fields
  WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(p[1] AS DATE) IS NOT NULL
    AND regexp_full_match(p[2], '[0-9]+(\\.[0-9]{1,2})?') AND regexp_full_match(p[3], '[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL),
buyers AS (
  SELECT user_id, max(sale_date) AS last_bought, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM purchases GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_bought) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS spend
FROM buyers
"""
