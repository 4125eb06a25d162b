"""DuckDB SQL equivalents of the ``service`` reports."""

from paysieve.plans.inputs_sql import TEST, count_where, scoring_ctes

CALLS = """(
    SELECT *, nullif(latency_s, 'nan') AS latency,
        if(endpoint IN ('/predict_single', '/predict_batch', '/metrics'), endpoint, 'other') AS route
    FROM api_calls
)"""

REQUEST_COUNTS = "SELECT endpoint, count(*) AS n_calls FROM api_calls GROUP BY endpoint"

ENDPOINT_TOTALS = f"""
SELECT endpoint, le, {count_where("latency <= replace(le, '+', '')::DOUBLE")} AS n_at_most, count(*) AS n_calls,
    count(latency) AS n_timed, coalesce(sum(latency), 0) AS latency_sum
FROM (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0',
        '7.5', '10.0', '+Inf']) AS le
    FROM {CALLS}
) GROUP BY endpoint, le
"""

LATENCY_HISTOGRAM = (
    f"SELECT * EXCLUDE (n_calls) FROM ({ENDPOINT_TOTALS}) WHERE n_timed > 0"
)

METRIC_SCRAPES = f"""
SELECT endpoint, scrape_at, count(*) AS new_calls, (sum(count(*)) OVER so_far)::BIGINT AS total_calls,
    coalesce(sum(sum(latency)) OVER so_far, 0) AS total_latency
FROM (SELECT *, make_timestamp((epoch_us(finished_at) + 4999999) // 5000000 * 5000000) AS scrape_at FROM {CALLS})
GROUP BY endpoint, scrape_at WINDOW so_far AS (PARTITION BY endpoint ORDER BY scrape_at)
"""

SCORE_HISTOGRAM = f"""{scoring_ctes(TEST)}
SELECT le, {count_where("p <= replace(le, '+', '')::DOUBLE")} AS n_at_most, count(*) AS n_scores, sum(p) AS probability_sum
FROM (SELECT p, unnest(['0.0', '0.1', '0.25', '0.5', '0.75', '0.9', '1.0', '+Inf']) AS le FROM scored) GROUP BY le
"""

_DECIMAL = r"-?[0-9]+\.[0-9]+"
_INTEGER = "[0-9]{1,18}"
_CALL = f"Endpoint=/[^ ,]*, Latency={_DECIMAL}s"

LOG_ENTRIES = rf"""
WITH started AS (
    SELECT DISTINCT file_id, line_no, try_strptime(line_text[:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        split_part(line_text, ' - ', 2) AS log_level, line_text[30 + length(log_level):] AS message
    FROM service_log WHERE regexp_matches(line_text, '^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d,\d\d\d - [A-Z]+ - ')
), entries AS (
    SELECT *, regexp_extract_all(message[strpos(message, ','):], '-?[0-9.]+') AS numbers, CASE
        WHEN regexp_full_match(message, '{_CALL}') THEN 'call'
        WHEN regexp_full_match(message, '{_CALL}, TransactionID={_INTEGER}, FraudProb={_DECIMAL}, Fraud=(True|False)') THEN 'single'
        WHEN regexp_full_match(message, '(?s){_CALL}, Rows={_INTEGER}, FraudProbRange=\({_DECIMAL}, {_DECIMAL}\), SampleIDs=\[.*\]')
            THEN 'batch'
        WHEN regexp_matches(message, '^/[^ ,]* ERROR: ') THEN 'error'
        ELSE 'other' END AS kind
    FROM started WHERE logged_at IS NOT NULL
)
SELECT file_id, line_no, logged_at, log_level, kind,
    CASE WHEN kind != 'other' THEN regexp_extract(message, '/[^ ,]*') END AS endpoint,
    CASE WHEN kind IN ('call', 'single', 'batch') THEN numbers[1]::DOUBLE END AS latency_s,
    CASE WHEN kind = 'single' THEN numbers[2]::BIGINT END AS TransactionID,
    CASE WHEN kind = 'single' THEN numbers[3]::DOUBLE END AS fraud_probability,
    CASE WHEN kind = 'single' THEN message LIKE '%True' END AS fraud,
    CASE WHEN kind = 'batch' THEN numbers[2]::BIGINT END AS n_rows,
    CASE WHEN kind = 'batch' THEN numbers[3]::DOUBLE END AS min_probability,
    CASE WHEN kind = 'batch' THEN numbers[4]::DOUBLE END AS max_probability,
    CASE WHEN kind = 'error' THEN message[strpos(message, ' ') + 8:] END AS error_text
FROM entries
"""

LOG_ERROR_DIGEST = f"""
WITH errors AS (
    SELECT *, lead(line_no) OVER (PARTITION BY file_id ORDER BY line_no) AS next_entry
    FROM ({LOG_ENTRIES}) QUALIFY kind = 'error'
), traces AS (
    SELECT *, (
        SELECT count(DISTINCT l.line_no) FROM service_log l
        WHERE l.file_id = e.file_id AND l.line_no > e.line_no AND (l.line_no < next_entry OR next_entry IS NULL)
    ) AS n_lines FROM errors e
)
SELECT endpoint, regexp_replace(error_text, '[0-9]+', '#', 'g') AS pattern, count(*) AS n_errors,
    count(DISTINCT file_id) AS n_files, min(logged_at) AS first_at, max(logged_at) AS last_at,
    sum(n_lines)::BIGINT AS trace_lines, max(n_lines) AS longest_trace
FROM traces GROUP BY ALL
"""

SCORING_FAILURE_RATE = f"""
SELECT logged_at::DATE AS log_date, endpoint, {count_where("kind != 'error'")} AS n_answered,
    {count_where("kind = 'error'")} AS n_failed, n_failed / count(*) AS failure_share,
    ({count_where("kind = 'single'")} + coalesce(sum(n_rows), 0))::BIGINT AS n_rows_scored
FROM ({LOG_ENTRIES}) WHERE kind IN ('single', 'batch', 'error') GROUP BY log_date, endpoint
"""
