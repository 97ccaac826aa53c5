"""Repairing risk messages that only a quoted score or an email's spelling keeps from the graph.

The enrichment matches customers exactly and takes numbers only.  A message that would
pass with its score unquoted, or under the one known spelling of its email, is put right
and appended to the topic, where every reader finds it like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch import schemas
from fallwatch.functions import codec
from fallwatch.operators.once import evaluate_once
from fallwatch.operators.ranking import rank_in_groups
from fallwatch.plans import profiles
from fallwatch.plans.identity import fold_email
from fallwatch.session import scratch_path
from fallwatch.sources import tables
from fallwatch.sources.files import path_exists
from fallwatch.sources.topics import read_topic

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _as_text(field: Column) -> Column:
    """A JSON field's text, null if it is no text."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def repaired_messages(risk_messages: DataFrame, change_messages: DataFrame) -> DataFrame:
    """Messages that one or both repairs make usable, with their old topic position.

    ``key`` is the repaired customer and ``value`` the message with customer and score replaced and all
    else as it was.  An email that is known in several other spellings stays as it is.
    """
    fields = F.from_json(codec.whole_json(codec.message_text("value")), "map<string,variant>",
                         {"allowNonNumericNumbers": "false"})
    sent = evaluate_once(risk_messages.dropDuplicates(["topic", "partition", "offset"]),
                         keep=["partition", "offset", "timestamp"], fields=fields)
    score, text = F.col("fields")["score"], _as_text(F.col("fields")["score"])
    number = (F.when(F.schema_of_variant(score).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), score)
              .when(text.rlike(JSON_NUMBER), F.try_parse_json(text)))
    sent = evaluate_once(sent, customer=_as_text(F.col("fields")["customer"]), number=number, quoted=text.isNotNull())
    spellings = (profiles.birth_years(change_messages).select("email").distinct()
                 .groupBy(fold_email(F.col("email")).alias("folded")).agg(F.collect_list("email").alias("emails")))
    known = F.array_contains("emails", F.col("customer"))
    email = F.when(known, F.col("customer")).when(F.size("emails") == 1, F.col("emails")[0])
    found = (sent.where("customer is not null and number is not null")
             .withColumn("folded", fold_email(F.col("customer"))).join(spellings, "folded")
             .where(F.col("quoted") | ~known).withColumn("email", email).where("email is not null"))
    value = F.transform_values("fields", lambda name, old: F.when(name == "customer", F.col("email").cast("variant"))
                               .when(name == "score", F.col("number")).otherwise(old))
    return found.select("partition", "offset", "timestamp", F.col("email").alias("key"), F.to_json(value).alias("value"),
                        F.try_variant_get("number", "$", "float").alias("score"))


def append_once(repaired: DataFrame, topic: DataFrame, folder: str) -> None:
    """Appends the repaired messages to ``folder``, the part of ``topic`` that this job writes.

    Messages that were appended before are left out.  Offsets go on behind the last of each partition.
    """
    spark = repaired.sparkSession
    new = repaired.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "partition", "timestamp", "offset")
    if path_exists(spark, folder):
        earlier = read_topic(spark, folder)
        new = new.join(earlier.select("key", "value").distinct(), ["key", "value"], "left_anti")
        topic = topic.unionByName(earlier)
    last = F.broadcast(topic.groupBy("partition").agg(F.max("offset").alias("last"), F.min("topic").alias("topic")))
    placed = rank_in_groups(new, ["partition"], ["offset"], out="place").join(last, "partition")
    rows = placed.withColumn("offset", F.col("last") + F.col("place")).withColumn("timestampType", F.lit(0))
    rows.select(*schemas.TOPIC_MESSAGE.names).write.mode("append").parquet(folder)


def risk_message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs the risk topic of a data folder, appends to a topic folder and returns what was repaired."""
    topic, folder = tables.risk_topic(spark, data_dir), scratch_path(spark, "risk-message-repair")
    repaired_messages(topic, tables.change_feed(spark, data_dir)).write.parquet(f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    append_once(repaired, topic, f"{folder}/topic")
    return repaired.drop("timestamp")
