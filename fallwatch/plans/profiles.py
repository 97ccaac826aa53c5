"""Customer profiles decoded from the store's change feed.

A change message carries a JSON envelope; its first sorted-set entry holds a
base64 member, which for the ``Customer`` set is a JSON profile.  These
functions peel that onion one layer at a time.  All of them are narrow
(map-only) transformations: no shuffle, no state, so they run unchanged on a
batch dump and on a stream, and scale linearly with the number of messages.

By design, only the first entry of a message is read and
the set name is not checked: any member with an email and a birthday counts
as a customer.  ``route_entries`` in ``fallwatch.plans.changes`` reads every
entry and decodes the set name when that is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import codec
from fallwatch.functions.rawjson import set_entries_as_written
from fallwatch.operators.once import evaluate_once
from fallwatch.plans.sql_fragments import CHANGE_ROWS
from fallwatch.sources import tables


def change_text(messages: DataFrame) -> DataFrame:
    """Each message's payload as UTF-8 text; topic metadata is dropped."""
    return messages.select(codec.message_text("value").alias("value"))


def envelopes(messages: DataFrame) -> DataFrame:
    """Each message parsed into the fixed envelope fields.

    Entry scores are the number text as written on the wire, which Spark's
    JSON reader cannot keep (see ``functions.rawjson``); the other fields come
    from the built-in parser.
    """
    text = messages.select(codec.message_text("value").alias("v"))
    env = codec.parse_envelope("v", fields=("key", "existType", "ch", "incr"))
    return (evaluate_once(text, env=env)
            .select("env.key", "env.existType", "env.ch", "env.incr",
                    set_entries_as_written(F.col("v")).alias("zSetEntries")))


def first_members(messages: DataFrame) -> DataFrame:
    """The set name (base64 text as written) and the first entry's encoded member."""
    env = codec.parse_envelope(codec.message_text("value"))
    return messages.select(env.getField("key").alias("key"),
                           codec.first_entry_element(env).alias("element"))


def decoded_members(messages: DataFrame) -> DataFrame:
    """The set name as written and the first member decoded from base64."""
    return (first_members(messages)
            .select("key", codec.decode_base64_text("element").alias("member")))


def decoded_profiles(messages: DataFrame) -> DataFrame:
    """The first member of each message read as a customer profile.

    One row per message; a message without a usable member gives a row of
    nulls.  Each layer (envelope, member, profile) is parsed once per message,
    however many later filters and projections use its fields.
    """
    env = evaluate_once(messages, keep=[],
                        env=codec.parse_envelope(codec.message_text("value"),
                                                 fields=("zSetEntries",)))
    member = evaluate_once(env, keep=[],
                           member=codec.decode_base64_text(codec.first_entry_element(F.col("env"))))
    return (evaluate_once(member, keep=[], p=codec.parse_profile("member"))
            .select("p.customerName", "p.email", "p.phone", "p.birthDay"))


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with both an email and a birthday; empty text counts as present."""
    return (profiles.where(F.col("email").isNotNull() & F.col("birthDay").isNotNull())
            .select("email", "birthDay"))


def with_birth_year(complete: DataFrame) -> DataFrame:
    """Adds the unvalidated birth-year text of each complete profile."""
    return complete.select("email", "birthDay",
                           codec.birth_year("birthDay").alias("birthYear"))


def birth_years(messages: DataFrame) -> DataFrame:
    """``email, birthYear`` for every change message with a complete first member.

    Replayed and republished messages give repeated rows; nothing is
    deduplicated.
    """
    return (with_birth_year(complete_profiles(decoded_profiles(messages)))
            .select("email", "birthYear"))


# Jobs over the data folder -------------------------------------------------

def change_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text of every change message, replays included."""
    return change_text(tables.change_feed(spark, data_dir))


def parse_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change message parsed into the fixed envelope fields."""
    return envelopes(tables.change_feed(spark, data_dir))


def first_set_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set name text and first encoded member of every change message."""
    return first_members(tables.change_feed(spark, data_dir))


def decode_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """First member of every change message decoded from base64."""
    return decoded_members(tables.change_feed(spark, data_dir))


def decode_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First member of every change message read as a profile."""
    return decoded_profiles(tables.change_feed(spark, data_dir))


def complete_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded profiles that have both an email and a birthday."""
    return complete_profiles(decoded_profiles(tables.change_feed(spark, data_dir)))


def birth_year_of_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete profiles with their unvalidated birth-year text."""
    return with_birth_year(
        complete_profiles(decoded_profiles(tables.change_feed(spark, data_dir))))


def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """``email, birthYear`` decoded from the whole change feed, in batch."""
    return birth_years(tables.change_feed(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------

CHANGE_MESSAGE_TEXT_SQL = "SELECT decode(value) AS value FROM change_feed"

FIRST_SET_MEMBER_SQL = f"WITH {CHANGE_ROWS} SELECT key, element FROM change_rows"

DECODE_SET_MEMBERS_SQL = f"WITH {CHANGE_ROWS} SELECT key, member FROM change_members"

DECODE_CUSTOMER_PROFILES_SQL = (
    f"WITH {CHANGE_ROWS} SELECT customerName, email, phone, birthDay FROM profiles")

COMPLETE_PROFILES_SQL = f"WITH {CHANGE_ROWS} SELECT email, birthDay FROM birth_years"

BIRTH_YEAR_OF_PROFILES_SQL = (
    f"WITH {CHANGE_ROWS} SELECT email, birthDay, birthYear FROM birth_years")

CUSTOMER_BIRTH_YEARS_SQL = f"WITH {CHANGE_ROWS} SELECT email, birthYear FROM birth_years"
