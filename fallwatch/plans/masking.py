"""Copies of both topics for a test environment, without personal data.

Emails, names and phone numbers get invented texts that only a secret ties to the
original ones.  Equal texts get equal replacements, so every job finds the same matches in the
copy: exact emails, spellings that differ in letter case or surrounding spaces, and phone
numbers that differ in their punctuation.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch import schemas
from fallwatch.functions import codec
from fallwatch.operators.once import evaluate_once
from fallwatch.plans.identity import MIN_PHONE_DIGITS
from fallwatch.plans.study import pseudonym
from fallwatch.sources import tables

SECRET_SETTING = "spark.fallwatch.copy.secret"
EMAIL_FIELDS = ("email", "customer", "user")
ENTRY_FIELDS = ("zSetEntries", "zsetEntries")
PHONE_LENGTH = 30


def _with(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with the value computed once, however often ``fn`` uses it."""
    return F.get(F.transform(F.array(value), fn), 0)


class Masking:
    """Invented texts in place of personal ones, under one secret."""

    def __init__(self, secret: bytes):
        self._secret = secret

    def _letters(self, kind: str, text: Column) -> Column:
        """64 letters from a to p that stand for a text of this kind."""
        return F.translate(pseudonym(F.concat(F.lit(f"{kind}:"), text), self._secret), "0123456789abcdef", "abcdefghijklmnop")

    def email(self, text: Column) -> Column:
        """The same address for all spellings of an email, in a letter case of its own for each; outer spaces stay."""
        def spelled(core: Column) -> Column:
            name, marks = self._letters("email", F.lower(core)), self._letters("spelling", core)
            mixed = F.zip_with(F.split(name, ""), F.split(marks, ""),
                               lambda letter, mark: F.when(mark < "i", F.upper(letter)).otherwise(letter))
            return F.concat(F.when(core == F.lower(core), name).otherwise(F.array_join(mixed, "")), F.lit("@example.test"))
        core = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
        return F.concat(F.regexp_extract(text, r"(?U)^\s*", 0), _with(core, spelled),
                        F.when(core == "", "").otherwise(F.regexp_extract(text, r"(?U)\s*\z", 0)))

    def phone(self, text: Column) -> Column:
        """The same number for equal digits, with letters behind it if there was more than digits."""
        digits = F.regexp_replace(text, "[^0-9]", "")
        number = F.substring(F.translate(pseudonym(F.concat(F.lit("digits:"), digits), self._secret), "abcdef", "012345"), 1, PHONE_LENGTH)
        long = F.length(digits) >= MIN_PHONE_DIGITS
        return F.concat(F.when(long, number).otherwise(""), F.when(long & (digits == text), "").otherwise(self._letters("phone", text)))

    @staticmethod
    def birthday(text: Column) -> Column:
        """The year in its old format; month and day become 01 and words become x."""
        text = F.regexp_replace(text, r"(?<![0-9])([0-9]{4})[0-9]{4}(?![0-9])", "$10101")
        text = F.regexp_replace(text, r"(?<![0-9])([0-9]{1,3}|[0-9]{5,7}|[0-9]{9,})(?![0-9])", "01")
        return F.regexp_replace(text, r"\p{L}+", "x")

    def json(self, text: Column, field: Callable[[Column, Column], Column]) -> Column:
        """A JSON object with ``field(name, value)`` for each value.

        Other JSON values become an invented JSON text, and what is no JSON stays so.
        """
        def masked(text: Column) -> Column:
            whole = codec.whole_json(text)
            fields = F.from_json(whole, "map<string,variant>", {"allowNonNumericNumbers": "false"})
            return _with(F.to_json(F.transform_values(fields, field)), lambda done: F.when(done.isNotNull(), done)
                         .when(whole.isNotNull() & ~text.rlike(r"\A\s*\{"), F.concat(F.lit('"'), self._letters("text", text), F.lit('"')))
                         .when(text.isNotNull(), F.concat(F.lit("{"), self._letters("text", text))))
        return _with(text, masked)

    def _field(self, name: Column, value: Column) -> Column:
        def by_name(text: Column) -> Column:
            new = (F.when(name.isin(*EMAIL_FIELDS), self.email(text))
                   .when(name == "customerName", self._letters("name", text))
                   .when(name == "phone", self.phone(text)).when(name == "birthDay", self.birthday(text)))
            return F.coalesce(new.cast("variant"), value)
        return _with(F.try_variant_get(value, "$", "string"), by_name)

    def element(self, element: Column) -> Column:
        """A set member in base64; an element that is not base64 stays so."""
        def masked(text: Column) -> Column:
            member = F.regexp_replace(F.base64(self.json(text, self._field).cast("binary")), r"[\r\n]", "")
            return F.when(text.isNotNull(), member).otherwise(F.concat(F.lit("!"), self._letters("element", element)))
        return F.when(element.isNotNull(), _with(codec.decode_base64_text(element), masked))

    def value(self, text: Column) -> Column:
        """A message of either topic: its own fields, and the members it writes to a set."""
        def entry(name: Column, value: Column) -> Column:
            new = self.element(F.try_variant_get(value, "$", "string")).cast("variant")
            return F.when(name == "element", F.coalesce(new, value)).otherwise(value)

        def field(name: Column, value: Column) -> Column:
            entries = F.try_variant_get(value, "$", "array<map<string,variant>>")
            entries = F.transform(entries, lambda one: F.transform_values(one, entry))
            return F.when(name.isin(*ENTRY_FIELDS), F.to_variant_object(entries)).otherwise(self._field(name, value))
        return self.json(text, field)


def masked_copy(change_messages: DataFrame, risk_messages: DataFrame, secret: bytes) -> DataFrame:
    """Every message of both topics, repeats included, with invented personal data.

    Replaced are the fields ``email``, ``customer``, ``user``, ``customerName`` and ``phone`` of
    messages and set members, and the keys of risk messages; birthdays keep their year.
    """
    masking = Masking(secret)
    others = [name for name in schemas.TOPIC_MESSAGE.names if name not in ("key", "value")]

    def copied(messages: DataFrame, key: Column) -> DataFrame:
        new = evaluate_once(messages, keep=others, key=key, value=masking.value(codec.message_text("value")).cast("binary"))
        return new.select(*schemas.TOPIC_MESSAGE.names)
    return copied(change_messages, F.col("key")).unionByName(
        copied(risk_messages, masking.email(codec.message_text("key")).cast("binary")))


def test_environment_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics of a data folder, masked under the session's ``spark.fallwatch.copy.secret``.

    Without that setting each run draws a secret of its own, and its copy matches no other one.
    """
    secret = spark.conf.get(SECRET_SETTING, None)
    return masked_copy(tables.change_feed(spark, data_dir), tables.risk_topic(spark, data_dir),
                       secret.encode() if secret else os.urandom(32))
