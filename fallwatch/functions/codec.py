"""Decoding and encoding of the wire formats, as column expressions.

Nothing here leaves the JVM: JSON is parsed with ``from_json`` against the
fixed schemas, base64 with ``try_to_binary`` (which never throws), and
output JSON is written with ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallwatch import schemas

# Standard base64 with padding, as the capture connector writes it.  Spark's
# decoder also accepts spaces and missing padding, so the text is checked
# against the alphabet first and anything else decodes to null.
STRICT_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(c: Column | str) -> Column:
    """Message bytes read as UTF-8 text; null stays null."""
    return _col(c).cast("string")


def _narrow(schema: StructType, fields: tuple[str, ...] | None) -> StructType:
    if fields is None:
        return schema
    return StructType([f for f in schema.fields if f.name in fields])


def whole_json(text: Column | str) -> Column:
    """The text if it is one JSON value from its first to its last character, else null.

    Spark's JSON functions stop after the first value, so ``{...} junk`` would
    pass.  As the first of two array elements, such a text breaks the array, unless it closes
    the array itself; then it cannot also be the first of two object fields.
    """
    text = _col(text)
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))) == 2
    return F.when(in_array & (~F.contains(text, F.lit("]")) | in_object), text)


def _parse(text: Column | str, schema: StructType) -> Column:
    """Strict parse: quoted ``NaN`` and ``Infinity`` are text, not numbers."""
    return F.from_json(whole_json(text), schema, {"allowNonNumericNumbers": "false"})


def parse_envelope(text: Column | str, fields: tuple[str, ...] | None = None) -> Column:
    """The change envelope struct; null or non-JSON text gives null fields.

    ``fields`` limits the parse to those envelope fields, for callers that
    need only some of them.
    """
    return _parse(text, _narrow(schemas.CHANGE_ENVELOPE, fields))


def first_entry_element(envelope: Column) -> Column:
    """``element`` of the first ``zSetEntries`` entry, null when there is none.

    ``get`` returns null for an index past the end instead of throwing under
    ANSI mode.
    """
    return F.get(envelope.getField("zSetEntries"), 0).getField("element")


def decode_base64_text(c: Column | str) -> Column:
    """Standard base64 text decoded to UTF-8 text, null when not valid base64."""
    c = _col(c)
    return F.when(c.rlike(STRICT_BASE64),
                  F.try_to_binary(c, F.lit("base64")).cast("string"))


def parse_profile(text: Column | str) -> Column:
    """A customer profile struct from a decoded set member."""
    return _parse(text, schemas.CUSTOMER_PROFILE)


def parse_risk(text: Column | str, fields: tuple[str, ...] | None = None) -> Column:
    """A risk event struct (customer, score as float, riskDate as text)."""
    return _parse(text, _narrow(schemas.RISK_EVENT, fields))


def birth_year(birthday: Column | str) -> Column:
    """The birthday text before its first hyphen, or the whole text.

    Deliberately unvalidated: ``03/04/1950`` stays whole and an empty
    birthday gives an empty year.
    """
    return F.substring_index(_col(birthday), "-", 1)


def to_message_value(*columns: str) -> Column:
    """All given columns, in order, as one compact JSON object.

    Null fields are omitted and a float is written with at least one decimal
    digit (``7.0``), as ``to_json`` does.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
