"""Shared pieces of the reference SQL (DuckDB dialect) for the jobs.

Each job module defines ``<JOB>_SQL`` constants that state, in plain SQL over
the raw tables (``change_feed``, ``risk_topic``, ``step_taps``,
``profile_export``), what the job returns.  They are an independent check of
the Spark code: the decoding below is written from the wire format, not from
the Spark functions, so a mistake in one does not cancel out in the other.
"""

# Standard base64 with padding, and ISO-8601 dates and instants with offset.
B64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
               r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
ISO_DATE_OR_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                       r"(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$")

# Every risk message: position, text, the object (null unless a JSON object)
# and its parsed fields.
RISK_ROWS = f"""
risk_raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS message_time,
         decode(key) AS key_text, decode(value) AS v
  FROM risk_topic
),
risk_obj AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM risk_raw
),
risk_rows AS (
  SELECT topic, "partition", "offset", message_time, key_text, v,
         j IS NOT NULL AS is_object,
         j->>'$.customer' AS customer,
         CASE WHEN json_type(j, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')
              THEN CAST(json_extract(j, '$.score') AS FLOAT) END AS score,
         j->>'$.riskDate' AS risk_date_text
  FROM risk_obj
),
risk_parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(risk_date_text, '{ISO_DATE_OR_INSTANT}')
              THEN try_cast(substr(risk_date_text, 1, 10) AS DATE) END AS risk_date,
         CASE WHEN regexp_matches(risk_date_text, '{ISO_INSTANT}')
              THEN try_cast(risk_date_text AS TIMESTAMPTZ) END AS risk_time
  FROM risk_rows
),
risk_valid_all AS (
  SELECT * FROM risk_parsed
  WHERE customer IS NOT NULL AND score IS NOT NULL AND risk_time IS NOT NULL
),
risk_valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY message_time) AS rn
    FROM risk_valid_all) WHERE rn = 1
)"""

# Every change message with its envelope fields and decoded first member.
CHANGE_ROWS = f"""
change_raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS message_time, decode(value) AS v
  FROM change_feed
),
change_obj AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM change_raw
),
change_rows AS (
  SELECT *, j->>'$.key' AS key,
         CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY'
              THEN json_array_length(j, '$.zSetEntries') END AS n_entries,
         j->>'$.zSetEntries[0].element' AS element
  FROM change_obj
),
change_members AS (
  SELECT *, CASE WHEN regexp_matches(element, '{B64}')
                 THEN try(decode(from_base64(element))) END AS member
  FROM change_rows
),
change_profiles AS (
  SELECT *, CASE WHEN json_valid(member) AND json_type(member) = 'OBJECT' THEN member END AS pj
  FROM change_members
),
profiles AS (
  SELECT "partition", "offset", message_time,
         pj->>'$.customerName' AS customerName, pj->>'$.email' AS email,
         pj->>'$.phone' AS phone, pj->>'$.birthDay' AS birthDay
  FROM change_profiles
),
birth_years AS (
  SELECT "partition", "offset", message_time, email, birthDay,
         split_part(birthDay, '-', 1) AS birthYear
  FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL
)"""

# Every entry of every change message, with decoded set name and member.
CHANGE_ENTRIES = f"""
entry_src AS (
  SELECT "partition", "offset", "timestamp" AS message_time,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM change_feed
),
entry_pos AS (
  SELECT *, unnest(range(CAST(json_array_length(j, '$.zSetEntries') AS BIGINT))) AS pos
  FROM entry_src WHERE json_type(j, '$.zSetEntries') = 'ARRAY'
),
entries AS (
  SELECT "partition", "offset", message_time,
         CASE WHEN regexp_matches(j->>'$.key', '{B64}')
              THEN try(decode(from_base64(j->>'$.key'))) END AS set_name,
         CASE WHEN regexp_matches(j->>('$.zSetEntries[' || pos || '].element'), '{B64}')
              THEN try(decode(from_base64(j->>('$.zSetEntries[' || pos || '].element')))) END AS member,
         try_cast(j->>('$.zSetEntries[' || pos || '].score') AS DOUBLE) AS score,
         CAST(pos AS INTEGER) AS pos,
         j->>'$.existType' AS existType,
         try_cast(j->>'$.ch' AS BOOLEAN) AS ch,
         try_cast(j->>'$.incr' AS BOOLEAN) AS incr
  FROM entry_pos
),
customer_members AS (
  SELECT "partition", "offset", pos, message_time,
         CASE WHEN json_valid(member) AND json_type(member) = 'OBJECT' THEN member END AS pj
  FROM entries WHERE set_name = 'Customer'
),
members AS (
  SELECT "partition", "offset", pos, message_time,
         pj->>'$.customerName' AS customerName, pj->>'$.email' AS email,
         pj->>'$.phone' AS phone, pj->>'$.birthDay' AS birthDay
  FROM customer_members
)"""

# Distinct tests by token, as the token summary defines them.
TOKEN_TESTS = """
tok_steps AS (
  SELECT test_token, step_id, min(tapped_at) AS tapped_at, min(customer) AS customer
  FROM step_taps WHERE test_token IS NOT NULL GROUP BY test_token, step_id
),
tok_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_token ORDER BY tapped_at, step_id) AS n
  FROM tok_steps
),
token_tests AS (
  SELECT test_token, min(customer) AS customer, count(*) AS n_taps,
         min(tapped_at) AS started, max(tapped_at) AS last_tap,
         count(*) >= 30 AS completed,
         max(CASE WHEN n = 30 THEN tapped_at END) AS finished
  FROM tok_ranked GROUP BY test_token
)"""

def one_copy(where: str = "TRUE") -> str:
    """CTE ``one_copy``: per step id among rows matching ``where``, the copy
    received first, ties by the smallest (tapped_at, customer, test_token)."""
    return f"""
one_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step_id
           ORDER BY received_at, tapped_at, customer NULLS FIRST, test_token NULLS FIRST) AS rn
    FROM step_taps WHERE {where}) WHERE rn = 1
)"""


def json_number(expr: str) -> str:
    """A float as JSON with at least one decimal digit, as Spark writes it."""
    return (f"CASE WHEN {expr} = trunc({expr}) THEN printf('%.1f', {expr}) "
            f"ELSE CAST({expr} AS VARCHAR) END")


def enriched_value(customer: str, score: str, email: str, birth_year: str) -> str:
    """The compact JSON value of an enriched message, null score omitted."""
    return (f"'{{\"customer\":' || to_json({customer}) || "
            f"coalesce(',\"score\":' || ({json_number(score)}), '') || "
            f"',\"email\":' || to_json({email}) || ',\"birthYear\":' || to_json({birth_year}) || '}}'")
