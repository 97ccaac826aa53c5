"""Sorted-set entries with their scores as the number text written on the wire.

Spark's JSON reader turns a number read into a string field back into text
through a double, so ``1771490698765.0`` comes out as ``1.771490698765E12``
and ``0.50`` as ``0.5``.  Entry scores of the ``Session`` and ``Device`` sets
are such numbers, and the envelope job promises the text as written.  This
is the one place no built-in expression can express, so a vectorised pandas
UDF (Arrow batches, one small JSON parse per message) returns the entry
array with the raw number tokens; every other field keeps Spark's parser.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from fallwatch import schemas


def _text(value):
    """A JSON value as Spark renders it in a string field (numbers kept raw)."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def _entries(text):
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    entries = doc.get("zSetEntries")
    if not isinstance(entries, list):
        return None
    out = []
    for entry in entries:
        if not isinstance(entry, dict):
            out.append(None)
            continue
        element, score = entry.get("element"), entry.get("score")
        # parse_float/parse_int hand the raw number token over as a string
        out.append({"element": _text(element), "score": score if isinstance(score, str)
                    else _text(score)})
    return out


@pandas_udf(schemas.CHANGE_ENVELOPE["zSetEntries"].dataType)
def raw_set_entries(values: pd.Series) -> pd.Series:
    """``zSetEntries`` of each envelope text, entry scores as written."""
    return values.map(_entries)


def set_entries_as_written(text: Column) -> Column:
    """Column form of ``raw_set_entries``."""
    return raw_set_entries(text)
