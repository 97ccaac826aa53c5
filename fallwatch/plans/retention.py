"""How many customers keep taking tests in the months after their first one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.time import utc_day
from fallwatch.plans import assessments
from fallwatch.plans.identity import fold_email
from fallwatch.plans.sql_fragments import TOKEN_TESTS
from fallwatch.sources import tables


def retention(tests: DataFrame) -> DataFrame:
    """Per cohort, the month of a person's first test, how many of it test again in each later month.

    Each person and month counts once, so busy accounts weigh no more than others.  Email
    spellings that differ in letter case or surrounding white space are one person.
    """
    active = (tests.where(F.col("completed") & F.col("customer").isNotNull())
              .select(fold_email(F.col("customer")).alias("person"), F.trunc(utc_day("finished"), "month").alias("month")).distinct())
    cohorts = active.groupBy("person").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_customers"))
    month_no = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).alias("month_no")
    return (active.join(cohorts, "person").groupBy("cohort", month_no).agg(F.count(F.lit(1)).alias("n_active"))
            .join(sizes, "cohort").select("cohort", "month_no", "n_customers", "n_active"))


def testing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention over all finished tests of a data folder."""
    return retention(assessments.token_tests(tables.step_taps(spark, data_dir)))


TESTING_RETENTION_SQL = rf"""WITH {TOKEN_TESTS},
a AS (
  SELECT DISTINCT lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) AS person,
         CAST(date_trunc('month', finished AT TIME ZONE 'UTC') AS DATE) AS month
  FROM token_tests WHERE completed AND customer IS NOT NULL
),
c AS (SELECT *, min(month) OVER (PARTITION BY person) AS cohort FROM a),
s AS (SELECT cohort, count(DISTINCT person) AS n_customers FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, n_customers, count(*) AS n_active
FROM c JOIN s USING (cohort) GROUP BY ALL"""
