"""Building small topic tables in tests.

The default profile (name, email, phone, birthday) is made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from fallwatch import schemas

T0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def change_value(members: list[str] | None, set_name: str = "Customer", *,
                 exist_type: str = "NONE", incr: bool = False, scores=None,
                 raw_elements: list[str] | None = None) -> str:
    """A change envelope as the capture connector writes it."""
    elements = raw_elements if raw_elements is not None else [b64(m) for m in (members or [])]
    scores = scores or [0.0] * len(elements)
    entries = [{"element": e, "score": s} for e, s in zip(elements, scores)]
    return json.dumps({"key": b64(set_name), "existType": exist_type, "ch": False,
                       "incr": incr, "zSetEntries": entries, "zsetEntries": entries},
                      separators=(",", ":"))


def profile(name="Ada Vale", email="ada@example.com", phone="5550100001",
            birthday="1948-06-02", **extra) -> str:
    doc = {"customerName": name, "email": email, "phone": phone, "birthDay": birthday}
    doc = {k: v for k, v in doc.items() if v is not ...}
    doc.update(extra)
    return json.dumps(doc, separators=(",", ":"))


def messages(spark, values, topic: str = "t", key: str | None = None, start=T0,
             partition: int = 0, first_offset: int = 0):
    """A topic table with one message per value, one second apart."""
    rows = []
    for i, v in enumerate(values):
        rows.append((key.encode() if key else None,
                     v.encode("utf-8") if isinstance(v, str) else v,
                     topic, partition, first_offset + i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)
