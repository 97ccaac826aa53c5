"""The store's change feed: landing, validation, routing and rebuilding sets.

Every write to the store publishes one envelope.  These jobs read all
entries of an envelope (not only the first, as the profile decoder does),
decode the set name, and rebuild state from the log: the current contents of
each sorted set, and each customer's current profile and version history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import codec
from fallwatch.operators.once import evaluate_once
from fallwatch.operators.ordered import previous_within
from fallwatch.operators.ranking import rank_in_groups
from fallwatch.plans.sql_fragments import B64, CHANGE_ENTRIES, CHANGE_ROWS
from fallwatch.sources import tables

CUSTOMER_SET = "Customer"

# Reasons a change message cannot give a usable profile, in the order they
# are checked; the first that applies wins.
PROFILE_REASONS = ["null_value", "bad_envelope", "no_entries", "bad_base64",
                   "bad_member", "missing_email", "missing_birthday", "ok"]


def is_json_object(text: Column) -> Column:
    """True when the whole text is one valid JSON object (no array, nothing cut off or added)."""
    return F.json_object_keys(codec.whole_json(text)).isNotNull()


def route_entries(messages: DataFrame, set_name: str | None = None) -> DataFrame:
    """One row per sorted-set entry of every message, with decoded names.

    Columns: partition, offset, message_time, set_name, member, score (double,
    null when not numeric), pos (0-based), existType, ch, incr.  With
    ``set_name`` only entries of that set (exact, case-sensitive) are kept.
    """
    parsed = evaluate_once(
        messages.select("partition", "offset", F.col("timestamp").alias("message_time"),
                        "value"),
        keep=["partition", "offset", "message_time"],
        env=codec.parse_envelope(codec.message_text("value")))
    rows = (parsed
            .select("partition", "offset", "message_time",
                    codec.decode_base64_text("env.key").alias("set_name"),
                    F.col("env.existType").alias("existType"),
                    F.col("env.ch").alias("ch"), F.col("env.incr").alias("incr"),
                    F.posexplode("env.zSetEntries").alias("pos", "entry")))
    if set_name is not None:
        rows = rows.where(F.col("set_name") == F.lit(set_name))
    return rows.select(
        "partition", "offset", "message_time", "set_name",
        codec.decode_base64_text("entry.element").alias("member"),
        F.col("entry.score").try_cast("double").alias("score"),
        F.col("pos").cast("int").alias("pos"), "existType", "ch", "incr")


def customer_members(messages: DataFrame) -> DataFrame:
    """Every entry of ``Customer`` set messages decoded into profile fields.

    Columns: partition, offset, pos, message_time, customerName, email,
    phone, birthDay.
    """
    entries = route_entries(messages, CUSTOMER_SET).select(
        "partition", "offset", "pos", "message_time", "member")
    return (evaluate_once(entries, keep=["partition", "offset", "pos", "message_time"],
                          p=codec.parse_profile(F.col("member")))
            .select("partition", "offset", "pos", "message_time",
                    "p.customerName", "p.email", "p.phone", "p.birthDay"))


def snapshot(entries: DataFrame) -> DataFrame:
    """Current contents of every sorted set from its plain add writes, ranked.

    Plain adds are ``existType = NONE`` and ``incr = false``.  The last write
    of a member (by message time, offset, position, partition) sets its
    score; the rank orders a set by score, then member.  The last write per
    member is a partial aggregate, and the rank is computed by a global sort
    so one huge set is still ranked in parallel.
    """
    adds = entries.where(
        (F.col("existType") == "NONE") & (F.col("incr") == F.lit(False))
        & F.col("set_name").isNotNull() & F.col("member").isNotNull()
        & F.col("score").isNotNull())
    current = adds.groupBy("set_name", "member").agg(
        F.max_by("score", F.struct("message_time", "offset", "pos", "partition")).alias("score"))
    return rank_in_groups(current, ["set_name"], ["score", "member"], out="rank")


def profile_current(members: DataFrame) -> DataFrame:
    """One current profile per exact email; the latest write wins.

    ``n_writes`` counts every member seen for the email, replays included.
    """
    order = F.struct("message_time", "offset", "pos", "partition")
    fields = F.struct("customerName", "phone", "birthDay", "message_time")
    return (members.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.max_by(fields, order).alias("last"), F.count(F.lit(1)).alias("n_writes"))
            .select("email", "last.customerName", "last.phone", "last.birthDay",
                    F.col("last.message_time").alias("updated_at"), "n_writes"))


def profile_history(members: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Version history per email with validity intervals.

    A version is (customerName, phone, birthDay), nulls equal to nulls.
    Consecutive equal versions collapse; a version that returns after another
    starts a new row.  Ordered per email by (message time, offset, position,
    partition) with the bucketed ordered operators, so an email with a huge
    number of writes is still processed in parallel.
    """
    order = ["message_time", "offset", "pos", "partition"]
    m = members.where(F.col("email").isNotNull()).select(
        "email", "customerName", "phone", "birthDay", *order)
    with_prev = previous_within(m, ["email"], order,
                                ["customerName", "phone", "birthDay", "message_time"],
                                prefix="prev_", bucket_seconds=bucket_seconds)
    changed = (with_prev.where(
        F.col("prev_message_time").isNull()
        | ~F.col("customerName").eqNullSafe(F.col("prev_customerName"))
        | ~F.col("phone").eqNullSafe(F.col("prev_phone"))
        | ~F.col("birthDay").eqNullSafe(F.col("prev_birthDay")))
        .select("email", "customerName", "phone", "birthDay", *order))
    with_next = previous_within(changed, ["email"], order, ["message_time"],
                                prefix="next_", bucket_seconds=bucket_seconds,
                                ascending=False)
    return with_next.select(
        "email", "customerName", "phone", "birthDay",
        F.col("message_time").alias("valid_from"),
        F.col("next_message_time").alias("valid_to"),
        F.col("next_message_time").isNull().alias("is_current"))


def landed(messages: DataFrame) -> DataFrame:
    """One row per distinct position with decoded set name and write flags."""
    text = codec.message_text("value")
    env = codec.parse_envelope(text)
    entries = env.getField("zSetEntries")
    rows = messages.select(
        "partition", "offset", F.col("timestamp").alias("message_time"),
        codec.decode_base64_text(env.getField("key")).alias("set_name"),
        env.getField("existType").alias("exist_type"),
        env.getField("ch").alias("ch"), env.getField("incr").alias("incr"),
        F.when(entries.isNotNull(), F.size(entries)).cast("int").alias("n_entries"),
        text.alias("value_text"))
    return rows.dropDuplicates(["partition", "offset"])


def with_profile_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: the first check a message's profile fails, or ``ok``.

    Each layer is decoded once per message (see ``evaluate_once``), so the
    chain of checks reads plain columns.
    """
    text = evaluate_once(messages, raw_value=codec.message_text("value"))
    env = evaluate_once(text, env=codec.parse_envelope("raw_value"),
                        env_ok=is_json_object(F.col("raw_value")))
    member = evaluate_once(env, member=codec.decode_base64_text(
        codec.first_entry_element(F.col("env"))))
    prof = evaluate_once(member, p=codec.parse_profile("member"),
                         member_ok=is_json_object(F.col("member")))
    entries = F.col("env.zSetEntries")
    reason = (F.when(F.col("raw_value").isNull(), "null_value")
              .when(~F.col("env_ok"), "bad_envelope")
              .when(entries.isNull() | (F.size(entries) == 0), "no_entries")
              .when(F.col("member").isNull(), "bad_base64")
              .when(~F.col("member_ok"), "bad_member")
              .when(F.col("p.email").isNull(), "missing_email")
              .when(F.col("p.birthDay").isNull(), "missing_birthday")
              .otherwise("ok"))
    return prof.withColumn("reason", reason)


def validated_rows(messages: DataFrame) -> DataFrame:
    """Every message with its position and profile reason (replays repeat)."""
    return with_profile_reason(messages).select(
        "topic", "partition", "offset", F.col("timestamp").alias("message_time"),
        "reason", "raw_value")


def validated(messages: DataFrame) -> DataFrame:
    """One row per distinct position with the message's profile reason."""
    return validated_rows(messages.dropDuplicates(["partition", "offset"]))


def validation_report(messages: DataFrame) -> DataFrame:
    """Message counts per profile reason; replays count once."""
    return (validated(messages).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct value with its first delivery and copy count."""
    first = F.struct("timestamp", "partition", "offset")
    return (messages.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.min_by(F.struct("partition", "offset", "timestamp"), first).alias("f"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select(codec.message_text("value").alias("value_text"),
                    F.col("f.partition").alias("first_partition"),
                    F.col("f.offset").alias("first_offset"),
                    F.col("f.timestamp").alias("first_message_time"), "n_copies"))


def encode_profiles(rows: DataFrame, set_name: str = CUSTOMER_SET) -> DataFrame:
    """Profile rows as change messages in the store's wire format.

    ``value`` is the compact envelope {key, existType, ch, incr, zSetEntries,
    zsetEntries}; the member is the base64 of the compact profile JSON (null
    fields omitted) and the entry score the row's score, 0.0 when null.
    Base64 is written without line breaks.
    """
    def b64(c: Column) -> Column:
        return F.regexp_replace(F.base64(c.cast("binary")), r"[\r\n]", "")

    member = F.to_json(F.struct("customerName", "email", "phone", "birthDay"))
    entry = F.struct(b64(member).alias("element"),
                     F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))
    envelope = F.struct(b64(F.lit(set_name)).alias("key"),
                        F.lit("NONE").alias("existType"),
                        F.lit(False).alias("ch"), F.lit(False).alias("incr"),
                        F.array(entry).alias("zSetEntries"),
                        F.array(entry).alias("zsetEntries"))
    return rows.select(F.lit(set_name).alias("set_name"), F.to_json(envelope).alias("value"))


# Jobs over the data folder -------------------------------------------------

def route_change_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every change message with decoded set name and member."""
    return route_entries(tables.change_feed(spark, data_dir))


def sorted_set_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of every sorted set, ranked by score."""
    return snapshot(route_entries(tables.change_feed(spark, data_dir)))


def customer_profile_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per customer email, in batch."""
    return profile_current(customer_members(tables.change_feed(spark, data_dir)))


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full version history of each customer's profile, in batch."""
    return profile_history(customer_members(tables.change_feed(spark, data_dir)))


def change_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topic landed once per position, in batch."""
    return landed(tables.change_feed(spark, data_dir))


def profile_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages counted by the first reason their profile is unusable."""
    return validation_report(tables.change_feed(spark, data_dir))


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical change messages collapsed to their first delivery."""
    return first_deliveries(tables.change_feed(spark, data_dir))


def encode_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported profile rows encoded as change messages."""
    return encode_profiles(tables.profile_export(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------

ROUTE_CHANGE_ENTRIES_SQL = f"""WITH {CHANGE_ENTRIES}
SELECT "partition", "offset", message_time, set_name, member, score, pos, existType, ch, incr
FROM entries"""

SORTED_SET_SNAPSHOT_SQL = f"""WITH {CHANGE_ENTRIES},
adds AS (
  SELECT * FROM entries
  WHERE existType = 'NONE' AND incr = false AND set_name IS NOT NULL
    AND member IS NOT NULL AND score IS NOT NULL
),
cur AS (
  SELECT set_name, member, score FROM (
    SELECT *, row_number() OVER (PARTITION BY set_name, member
           ORDER BY message_time DESC, "offset" DESC, pos DESC, "partition" DESC) AS rn
    FROM adds) WHERE rn = 1
)
SELECT set_name, member, score,
       row_number() OVER (PARTITION BY set_name ORDER BY score, member) AS rank
FROM cur"""

CUSTOMER_PROFILE_CURRENT_SQL = f"""WITH {CHANGE_ENTRIES},
r AS (
  SELECT *, row_number() OVER (PARTITION BY email
              ORDER BY message_time DESC, "offset" DESC, pos DESC, "partition" DESC) AS rn,
         count(*) OVER (PARTITION BY email) AS n_writes
  FROM members WHERE email IS NOT NULL
)
SELECT email, customerName, phone, birthDay, message_time AS updated_at, n_writes
FROM r WHERE rn = 1"""

CUSTOMER_PROFILE_HISTORY_SQL = f"""WITH {CHANGE_ENTRIES},
o AS (
  SELECT *, lag(customerName) OVER w AS pc, lag(phone) OVER w AS pp,
         lag(birthDay) OVER w AS pb, row_number() OVER w AS rn
  FROM members WHERE email IS NOT NULL
  WINDOW w AS (PARTITION BY email ORDER BY message_time, "offset", pos, "partition")
),
c AS (
  SELECT * FROM o
  WHERE rn = 1 OR customerName IS DISTINCT FROM pc OR phone IS DISTINCT FROM pp
        OR birthDay IS DISTINCT FROM pb
)
SELECT email, customerName, phone, birthDay, message_time AS valid_from,
       lead(message_time) OVER w2 AS valid_to,
       row_number() OVER w2 = count(*) OVER (PARTITION BY email) AS is_current
FROM c WINDOW w2 AS (PARTITION BY email ORDER BY message_time, "offset", pos, "partition")"""

_ONE_CHANGE = f"""WITH {CHANGE_ROWS},
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY message_time) AS rn
    FROM change_profiles) WHERE rn = 1
)"""

CHANGE_FEED_LANDING_SQL = f"""{_ONE_CHANGE}
SELECT "partition", "offset", message_time,
       CASE WHEN regexp_matches(key, '{B64}') THEN try(decode(from_base64(key))) END AS set_name,
       j->>'$.existType' AS exist_type, try_cast(j->>'$.ch' AS BOOLEAN) AS ch,
       try_cast(j->>'$.incr' AS BOOLEAN) AS incr, CAST(n_entries AS INTEGER) AS n_entries,
       v AS value_text
FROM one"""

PROFILE_REASON = """CASE WHEN v IS NULL THEN 'null_value'
     WHEN j IS NULL THEN 'bad_envelope'
     WHEN n_entries IS NULL OR n_entries = 0 THEN 'no_entries'
     WHEN member IS NULL THEN 'bad_base64'
     WHEN pj IS NULL THEN 'bad_member'
     WHEN pj->>'$.email' IS NULL THEN 'missing_email'
     WHEN pj->>'$.birthDay' IS NULL THEN 'missing_birthday'
     ELSE 'ok' END"""

PROFILE_VALIDATION_REPORT_SQL = f"""{_ONE_CHANGE}
SELECT reason, count(*) AS n_messages FROM (SELECT {PROFILE_REASON} AS reason FROM one)
GROUP BY reason"""

CHANGE_FEED_DEDUP_SQL = """
SELECT decode(value) AS value_text, "partition" AS first_partition, "offset" AS first_offset,
       "timestamp" AS first_message_time, n_copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS n_copies
  FROM change_feed WHERE value IS NOT NULL)
WHERE rn = 1"""
