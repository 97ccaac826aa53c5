"""Checking the captured change feed against exports of the customer set itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.plans import changes
from fallwatch.plans.sql_fragments import CHANGE_ENTRIES
from fallwatch.sources import tables

FIELDS = ["customerName", "phone", "birthDay"]


def profiles_at(members: DataFrame, moments: DataFrame) -> DataFrame:
    """The profile that each email had at every moment of ``exported_at``.

    A write first counts at the earliest moment that is not before it, and only the last write
    of that stretch matters.  It then holds until the email's next such stretch.
    So the feed is read once, however many moments there are.
    """
    known = F.broadcast(moments.agg(F.array_sort(F.collect_set("exported_at")).alias("moments")))
    order = F.struct("message_time", "offset", "pos", "partition")
    stretches = (members.where(F.col("email").isNotNull()).join(known)
                 .withColumn("first", F.size(F.filter("moments", lambda m: m < F.col("message_time"))))
                 .groupBy("email", "first").agg(F.max_by(F.struct(*FIELDS), order).alias("feed")))
    until = F.lead("first").over(Window.partitionBy("email").orderBy("first"))
    held = stretches.withColumn("until", until).join(known)
    length = F.coalesce("until", F.size("moments")) - F.col("first")
    return held.select("email", "feed", F.explode(F.slice("moments", F.col("first") + 1, length)).alias("exported_at"))


def reconcile(export: DataFrame, members: DataFrame) -> DataFrame:
    """Snapshots and emails on which export and feed disagree, and how.

    ``missing_in_feed`` and ``missing_in_export`` name the side without the email; ``changed``
    means that no exported row of it equals the feed's profile.
    """
    exported = (export.where(F.col("email").isNotNull())
                .select("exported_at", "email", F.struct(*FIELDS).alias("row")).distinct())
    both = exported.join(profiles_at(members, export.select("exported_at").distinct()), ["exported_at", "email"], "full")
    problem = (F.when(F.col("feed").isNull(), "missing_in_feed").when(F.col("row").isNull(), "missing_in_export")
               .when(~F.col("row").eqNullSafe(F.col("feed")), "changed"))
    compared = both.select("exported_at", "email", problem.alias("problem"))
    # one equal row is enough
    return (compared.groupBy("exported_at", "email")
            .agg(F.when(F.count("problem") == F.count(F.lit(1)), F.max("problem")).alias("problem"))
            .where(F.col("problem").isNotNull()))


def profile_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares every export with the profiles captured up to its moment."""
    return reconcile(tables.profile_export(spark, data_dir),
                     changes.customer_members(tables.change_feed(spark, data_dir)))


PROFILE_EXPORT_RECONCILIATION_SQL = f"""WITH {CHANGE_ENTRIES},
s AS (SELECT DISTINCT exported_at FROM profile_export),
f AS (
  SELECT * FROM (
    SELECT exported_at, email, customerName, phone, birthDay, row_number() OVER (PARTITION BY exported_at, email
             ORDER BY message_time DESC, "offset" DESC, pos DESC, "partition" DESC) AS rn
    FROM s JOIN members ON message_time <= exported_at WHERE email IS NOT NULL)
  WHERE rn = 1
),
e AS (SELECT * FROM profile_export WHERE email IS NOT NULL)
SELECT DISTINCT exported_at, email, 'missing_in_feed' AS problem FROM e ANTI JOIN f USING (exported_at, email)
UNION ALL
SELECT exported_at, email, 'missing_in_export' FROM f ANTI JOIN e USING (exported_at, email)
UNION ALL
SELECT exported_at, email, 'changed' FROM f SEMI JOIN e USING (exported_at, email)
WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.exported_at = f.exported_at AND e.email = f.email AND e.phone IS NOT DISTINCT FROM f.phone
    AND e.customerName IS NOT DISTINCT FROM f.customerName AND e.birthDay IS NOT DISTINCT FROM f.birthDay)"""
