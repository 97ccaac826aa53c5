"""How a customer's latest risk score compares with people of about the same age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.plans import changes, risk, scores
from fallwatch.plans.changes import CUSTOMER_PROFILE_CURRENT_SQL
from fallwatch.plans.scores import CUSTOMER_LATEST_RISK_SQL
from fallwatch.sources import tables


def valid_birth_year(birthday: Column) -> Column:
    """The year of a birthday written as a real ``YYYY-MM-DD`` date, else null."""
    return F.when(birthday.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.year(birthday.try_cast("date")))


def among_peers(customers: DataFrame, span: int = 2) -> DataFrame:
    """``customer, birth_year, score`` with the number of peers and the percentile among them.

    Peers are all others born at most ``span`` years apart.  Customers are first counted
    per birth year and score; only these counts go to the neighbouring years, where a
    running sum gives how many score lower.  No two customers are ever paired.
    """
    counts = customers.groupBy("birth_year", "score").agg(F.count(F.lit(1)).alias("own"))
    shift = F.explode(F.sequence(F.lit(-span), F.lit(span))).alias("shift")
    near = (counts.select("score", "own", "birth_year", shift)
            .groupBy((F.col("birth_year") + F.col("shift")).alias("birth_year"), "score").agg(F.sum("own").alias("n")))
    year = Window.partitionBy("birth_year")
    below = F.coalesce(F.sum("n").over(year.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = near.select("birth_year", "score", "n", below.alias("below"), (F.sum("n").over(year) - 1).alias("n_peers"))
    share = (F.col("below") + (F.col("n") - 1) / 2) / F.nullif("n_peers", F.lit(0))
    return customers.join(placed, ["birth_year", "score"]).select(
        "customer", "birth_year", "score", "n_peers", share.alias("percentile"))


def risk_among_age_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored customer with a known birth year among the people of about that age."""
    latest = scores.latest_per_customer(risk.valid_risk(tables.risk_topic(spark, data_dir)))
    current = changes.profile_current(changes.customer_members(tables.change_feed(spark, data_dir)))
    born = current.select(F.col("email").alias("customer"), valid_birth_year(F.col("birthDay")).alias("birth_year"))
    return among_peers(latest.join(born.where("birth_year is not null"), "customer").select("customer", "birth_year", "score"))


RISK_AMONG_AGE_PEERS_SQL = f"""WITH l AS ({CUSTOMER_LATEST_RISK_SQL}), p AS ({CUSTOMER_PROFILE_CURRENT_SQL}),
c AS (
  SELECT customer, CAST(year(try_cast(birthDay AS DATE)) AS INTEGER) AS birth_year, score
  FROM l JOIN p ON customer = email
  WHERE regexp_full_match(birthDay, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(birthDay AS DATE) IS NOT NULL
)
SELECT a.customer, a.birth_year, a.score, count(b.customer) AS n_peers,
       avg(CASE WHEN b.score < a.score THEN 1.0 WHEN b.score = a.score THEN 0.5 WHEN b.score > a.score THEN 0.0 END) AS percentile
FROM c a LEFT JOIN c b ON a.customer <> b.customer AND abs(a.birth_year - b.birth_year) <= 2
GROUP BY ALL"""
