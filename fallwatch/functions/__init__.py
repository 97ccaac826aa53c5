"""Column expressions used by the jobs.  All run inside the JVM."""

from fallwatch.functions.codec import (birth_year, decode_base64_text,
                                       first_entry_element, message_text,
                                       parse_envelope, parse_profile,
                                       parse_risk, to_message_value)
from fallwatch.functions.time import (iso_date, iso_instant, seconds_between,
                                      utc_day)

__all__ = [
    "birth_year", "decode_base64_text", "first_entry_element", "message_text",
    "parse_envelope", "parse_profile", "parse_risk", "to_message_value",
    "iso_date", "iso_instant", "seconds_between", "utc_day",
]
