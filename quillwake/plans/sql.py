"""DuckDB SQL fragments shared by the reference queries."""

from quillwake.schemas import EVENT_KEYS, EVENT_OBJECTS, LAKE, column_name


def parse_epoch_seconds(expr: str) -> str:
    pattern = r"^ *([+-]?[0-9]{1,10})(\.[0-9]*)? *$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS BIGINT)"


def number(expr: str, max_digits: int = 18) -> str:
    return f"try_cast(regexp_extract({expr}, '^[0-9]{{1,{max_digits}}}$') AS BIGINT)"


def seconds_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def to_naive_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def quantile(expr: str, percentile: int) -> str:
    return f"list_sort(list({expr}))[({percentile} * count({expr}) + 99) // 100]"


def rollup(relation: str) -> str:
    """Build SQL that aggregates a relation with the lake's columns and `sec` into mart rows."""
    return f"""
        SELECT title, title_url, {seconds_to_timestamp("sec")} AS formatted_timestamp, {IS_BOT} AS is_bot,
               count(DISTINCT comment)::INT AS count_comments, try_strptime(ts, '%Y%m%d') AS ts
        FROM {relation} GROUP BY ALL"""


IS_BOT = "CASE WHEN bot = 'false' THEN '0' ELSE '1' END"
LAKE_COLUMNS = ", ".join(f'"{name}"' for name in LAKE.names)

# The lake with `sec`, the event time in epoch seconds.
CHANGES = (
    f"""(SELECT *, {parse_epoch_seconds('"timestamp"')} AS sec FROM lake_changes)"""
)

_TEXT_FIELDS = [
    *(key for key in EVENT_KEYS if key not in EVENT_OBJECTS),
    *(
        f"{key}.{subfield}"
        for key, subfields in EVENT_OBJECTS.items()
        for subfield in subfields
    ),
]
_EXTRACTED = ", ".join(
    f"""json_extract_string(doc, '/{field.replace(".", "/")}') AS "{column_name(field)}" """
    for field in _TEXT_FIELDS
)

# Topic records with all event fields flattened into columns, plus `sec` and the send day as `ts`.
EVENTS = f"""(
    SELECT *, {parse_epoch_seconds('"timestamp"')} AS sec, strftime(sent_at, '%Y%m%d') AS ts
    FROM (SELECT *, {_EXTRACTED} FROM (
        SELECT topic, "partition", "offset", {to_naive_utc('"timestamp"')} AS sent_at, value,
               CASE WHEN try(json_type(decoded)) = 'OBJECT' THEN decoded END AS doc
        FROM (SELECT *, try(decode(value)) AS decoded FROM topic_records))))"""

INITIAL_MART = f"""(
    SELECT title, title_url, {to_naive_utc("formatted_timestamp")} AS formatted_timestamp, is_bot,
           count_comments, {to_naive_utc("ts")} AS ts
    FROM mart_before)"""

# CTEs over the feed. The recursive `gate` CTE processes one connection per feed at each step.
FEED = f"""
    WITH RECURSIVE payloads AS (
        SELECT *, {seconds_to_timestamp("try_cast(regexp_extract(stamp, '^-?[0-9]{1,10}$') AS BIGINT)")}
                  AS event_time
        FROM (SELECT *, try(json_type(value)) AS kind, try(value -> '$.timestamp')::TEXT AS stamp
              FROM (SELECT DISTINCT feed, conn, seq, received_at, line[7:] AS value
                    FROM feed_lines WHERE starts_with(line, 'data: ')))),
    runs AS (SELECT feed, {to_naive_utc("started_at")} - INTERVAL 60 SECOND AS since FROM feed_runs),
    connections AS (
        SELECT feed, conn, row_number() OVER (PARTITION BY feed ORDER BY conn) AS step,
               coalesce(list(event_time ORDER BY seq) FILTER (seq IS NOT NULL), []) AS times
        FROM (SELECT DISTINCT feed, conn FROM feed_lines) LEFT JOIN payloads USING (feed, conn)
        GROUP BY feed, conn),
    gate(feed, step, conn, threshold, accepted, "cursor", ending) AS (
        SELECT feed, 0::BIGINT, NULL::BIGINT, since, 0::BIGINT, since, 'start' FROM runs
        UNION ALL
        SELECT feed, step, conn, since, n, CASE WHEN n > 0 THEN times[n] ELSE since END,
               CASE WHEN n = len(times) THEN 'closed'
                    WHEN times[n + 1] IS NULL THEN 'failed' ELSE 'stale' END
        FROM (SELECT c.*, g."cursor" AS since,
                     list_position([t IS NULL OR t < g."cursor" FOR t IN times] || [true], true)
                     - 1 AS n
              FROM gate g JOIN connections c ON c.feed = g.feed AND c.step = g.step + 1
              WHERE g.ending <> 'failed')),
    published AS (
        SELECT p.* FROM payloads p JOIN gate g USING (feed, conn)
        QUALIFY row_number() OVER (PARTITION BY feed, conn ORDER BY seq) <= accepted)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# CTEs over the staff CSVs: `parsed` holds data lines with their `outcome` and unquoted fields `f`,
# `staff` holds the valid rows with typed columns, and `exports` numbers accepted exports by date.
STAFF = f"""
    WITH parsed AS (
        SELECT *, CASE WHEN NOT regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)*') THEN 'quoting'
                       WHEN len(f) <> 9 THEN 'field_count'
                       WHEN f[8] IS NULL OR regexp_full_match(f[8], '[+-]?[0-9]+')
                            AND try_cast(f[8] AS BIGINT) IS NOT NULL THEN 'ok'
                       ELSE 'salary' END AS outcome
        FROM (SELECT *, [nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
                         FOR raw IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
              FROM staff_csv_lines WHERE line_no <> 1 AND line <> '')),
    staff AS (
        SELECT file_name, line_no, export_date, f[1] AS first_name, f[2] AS last_name,
               f[3] AS job_title, f[4] AS department, f[5] AS email, f[6] AS address,
               f[7] AS phone_number, try_cast(f[8] AS BIGINT) AS salary, f[9] AS password
        FROM parsed WHERE outcome = 'ok'),
    exports AS (
        SELECT export_date, row_number() OVER (ORDER BY export_date) AS step
        FROM (SELECT export_date FROM staff_csv_lines
              EXCEPT SELECT export_date FROM parsed WHERE outcome <> 'ok'))"""
