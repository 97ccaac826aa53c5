"""One current row per person from three streams that spell emails differently.

Profiles, risk scores and step taps arrive in any order, in batches of any size, and a
batch may come twice.  So each kind of record is first kept in a table of its own
under a key that makes a repeated record harmless: the last profile of a person, one score
per person and instant, one row per tap.  A batch then computes the persons it touches anew
from these tables, never from what the overview said before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch import schemas
from fallwatch.plans import assessments, changes, risk
from fallwatch.plans.identity import fold_email
from fallwatch.plans.sql_fragments import CHANGE_ENTRIES, RISK_ROWS, TOKEN_TESTS
from fallwatch.session import table_path
from fallwatch.sources.tables import CHANGE_FEED, RISK_TOPIC, STEP_TAPS
from fallwatch.sources.topics import read_topic_stream
from fallwatch.streaming.keyed import merge_keyed, read_keyed, read_keys
from fallwatch.streaming.runner import AVAILABLE_NOW, await_all, new_job_paths

_POSITION = "message_time TIMESTAMP, `offset` BIGINT, pos INT, partition INT"
PROFILE = f"person STRING, customerName STRING, phone STRING, birthDay STRING, {_POSITION}"
SCORE = "person STRING, risk_time TIMESTAMP, score FLOAT, message_time TIMESTAMP, partition INT, `offset` BIGINT"
TAP = "test_token STRING, step_id BIGINT, customer STRING, tapped_at TIMESTAMP"
TEST = "person STRING, test_token STRING, finished TIMESTAMP"
OVERVIEW = ("person STRING, customerName STRING, phone STRING, birthDay STRING, n_tests BIGINT, "
            "last_test TIMESTAMP, n_scores BIGINT, score FLOAT, score_time TIMESTAMP")


def _records(change_stream: DataFrame, risk_stream: DataFrame, tap_stream: DataFrame) -> DataFrame:
    """The three streams as one, each record in the column of its kind."""
    members = changes.customer_members(change_stream).where(F.col("email").isNotNull())
    valid = risk.decoded_positions(risk_stream).where("is_valid")
    taps = tap_stream.where(F.col("test_token").isNotNull())
    kinds = [members.withColumn("person", fold_email(F.col("email"))).select(F.struct(*_names(PROFILE)).alias("profile")),
             valid.withColumn("person", fold_email(F.col("customer"))).select(F.struct(*_names(SCORE)).alias("scored")),
             taps.select(F.struct(*_names(TAP)).alias("tap"))]
    first, *others = kinds
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def _names(schema: str) -> list[str]:
    return [field.split()[0].strip("`") for field in schema.split(", ")]


def _update_tests(taps: DataFrame, root: str) -> DataFrame:
    """Keeps new taps and computes their tests anew; returns the persons concerned.

    A test belongs to the smallest customer text among its taps.  Everyone else
    named there gets the test without a finish, in case an earlier batch had given it to them.
    """
    spark = taps.sparkSession
    merge_keyed(taps, f"{root}/taps", ["test_token", "step_id", "customer"], order=["tapped_at"], keep="least",
                bucket_on=["test_token"])
    stored = read_keys(spark, f"{root}/taps", taps.select("test_token"), TAP)
    tests = assessments.token_tests(stored).select("test_token", fold_email(F.col("customer")).alias("owner"), "finished")
    named = (stored.where(F.col("customer").isNotNull())
             .select("test_token", fold_email(F.col("customer")).alias("person")).distinct())
    found = named.join(tests, "test_token").select(
        "person", "test_token", F.when(F.col("person") == F.col("owner"), F.col("finished")).alias("finished"))
    merge_keyed(found, f"{root}/tests", ["person", "test_token"], bucket_on=["person"])
    return named.select("person")


def _overview(persons: DataFrame, root: str) -> DataFrame:
    """The current row of each person, from everything kept about them."""
    spark = persons.sparkSession
    profiles = read_keys(spark, f"{root}/profiles", persons, PROFILE).select(
        "person", "customerName", "phone", "birthDay", F.lit(True).alias("has_profile"))
    tests = (read_keys(spark, f"{root}/tests", persons, TEST).groupBy("person")
             .agg(F.count("finished").alias("n_tests"), F.max("finished").alias("last_test")))
    latest = F.max_by(F.struct("score", "risk_time"), F.struct("risk_time", "message_time", "partition", "offset"))
    scores = (read_keys(spark, f"{root}/scores", persons, SCORE).groupBy("person")
              .agg(F.count(F.lit(1)).alias("n_scores"), latest.alias("s"))
              .select("person", "n_scores", "s.score", F.col("s.risk_time").alias("score_time")))
    return (persons.join(profiles, "person", "left").join(tests, "person", "left").join(scores, "person", "left")
            .fillna(0, ["n_tests", "n_scores"]).fillna(False, ["has_profile"])
            .select(*_names(OVERVIEW), "has_profile"))


def start_customer_overview(change_stream: DataFrame, risk_stream: DataFrame, tap_stream: DataFrame, root: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the overview under ``root`` current as profiles, scores and taps arrive."""
    def write(batch: DataFrame, _: int) -> None:
        # Spark compresses plain columns in its cache, but not the fields of a struct.
        profiles, scores, taps = kinds = [batch.where(F.col(kind).isNotNull()).select(f"{kind}.*").persist()
                                          for kind in ("profile", "scored", "tap")]
        try:
            merge_keyed(profiles, f"{root}/profiles", ["person"], order=["message_time", "offset", "pos", "partition"])
            merge_keyed(scores, f"{root}/scores", ["person", "risk_time"], order=["message_time", "partition", "offset"],
                        bucket_on=["person"])
            persons = profiles.select("person").unionByName(scores.select("person"))
            if not taps.isEmpty():
                persons = persons.unionByName(_update_tests(taps, root))
            persons = persons.distinct().persist()
            if not persons.isEmpty():
                merge_keyed(_overview(persons, root), f"{root}/overview", ["person"])
            persons.unpersist()
        finally:
            for rows in kinds:
                rows.unpersist()

    return (_records(change_stream, risk_stream, tap_stream).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_overview(spark: SparkSession, root: str) -> DataFrame:
    """Everyone with a profile, a finished test or a score."""
    rows = read_keyed(spark, f"{root}/overview", f"{OVERVIEW}, has_profile BOOLEAN")
    return rows.where("has_profile or n_tests > 0 or n_scores > 0").drop("has_profile")


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three sources of a data folder into one row per person."""
    paths = new_job_paths(spark, "customer-overview")
    changed, scored = (read_topic_stream(spark, table_path(data_dir, n)) for n in (CHANGE_FEED, RISK_TOPIC))
    taps = read_topic_stream(spark, table_path(data_dir, STEP_TAPS), schema=schemas.STEP_TAP)
    await_all(start_customer_overview(changed, scored, taps, paths.table("tables"), paths.checkpoint))
    return read_overview(spark, paths.table("tables"))


def _fold(column: str) -> str:
    return f"lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"


CUSTOMER_OVERVIEW_SQL = rf"""WITH {CHANGE_ENTRIES}, {RISK_ROWS}, {TOKEN_TESTS},
p AS (
  SELECT * FROM (
    SELECT {_fold("email")} AS person, customerName, phone, birthDay, row_number() OVER (
             PARTITION BY {_fold("email")} ORDER BY message_time DESC, "offset" DESC, pos DESC, "partition" DESC) AS rn
    FROM members WHERE email IS NOT NULL)
  WHERE rn = 1
),
t AS (
  SELECT {_fold("customer")} AS person, count(*) AS n_tests, max(finished) AS last_test
  FROM token_tests WHERE completed AND customer IS NOT NULL GROUP BY 1
),
s AS (
  SELECT {_fold("customer")} AS person, count(DISTINCT risk_time) AS n_scores, max(risk_time) AS score_time,
         arg_max(score, (risk_time, message_time, "partition", "offset")) AS score
  FROM risk_valid GROUP BY 1
)
SELECT person, customerName, phone, birthDay, coalesce(n_tests, 0) AS n_tests, last_test,
       coalesce(n_scores, 0) AS n_scores, score, score_time
FROM p FULL JOIN t USING (person) FULL JOIN s USING (person)"""
