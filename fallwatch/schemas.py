"""Fixed schemas, applied on read and never inferred.

All fields are nullable; JSON fields that a schema does not declare are
ignored, and JSON field names are matched case-sensitively.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType,
                               FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# A message of a topic, with the columns of Spark's Kafka source.
TOPIC_MESSAGE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# One entry of a sorted-set write: the base64 member and its score.  The
# score is kept as the JSON text of the number ("0.0" stays "0.0").
SET_ENTRY = StructType([
    StructField("element", StringType()),
    StructField("score", StringType()),
])

# The change envelope the capture connector publishes for every store write.
# Only ``zSetEntries`` is declared; the wire repeats it as ``zsetEntries``.
CHANGE_ENVELOPE = StructType([
    StructField("key", StringType()),
    StructField("existType", StringType()),
    StructField("ch", BooleanType()),
    StructField("incr", BooleanType()),
    StructField("zSetEntries", ArrayType(SET_ENTRY)),
])

# A member of the ``Customer`` sorted set.
CUSTOMER_PROFILE = StructType([
    StructField("customerName", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("birthDay", StringType()),
])

# A risk-score message.  ``score`` is a 32-bit float and is null unless the
# field is a JSON number; ``riskDate`` is read as text so that both its date
# and its instant can be derived without depending on a time zone.
RISK_EVENT = StructType([
    StructField("customer", StringType()),
    StructField("score", FloatType()),
    StructField("riskDate", StringType()),
])

# One tap of the step button, as the app uploads it.
STEP_TAP = StructType([
    StructField("step_id", LongType()),
    StructField("customer", StringType()),
    StructField("test_token", StringType()),
    StructField("tapped_at", TimestampType()),
    StructField("received_at", TimestampType()),
])

# A snapshot row of the ``Customer`` sorted set.
PROFILE_EXPORT = StructType([
    StructField("email", StringType()),
    StructField("customerName", StringType()),
    StructField("phone", StringType()),
    StructField("birthDay", StringType()),
    StructField("score", DoubleType()),
    StructField("exported_at", TimestampType()),
])
