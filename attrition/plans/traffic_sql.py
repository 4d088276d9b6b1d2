"""Reference SQL (DuckDB dialect) for the request-log reports, used to test them.

Times are compared as naive UTC timestamps built from epoch microseconds.
"""

_HOUR = "make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 AS BIGINT))"
_DAY = "CAST(make_timestamp(epoch_us(ts)) AS DATE)"

_REST = ["ts", "model_version", "client", "customerID", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
         "InternetService", "StreamingTV", "Contract", "PaperlessBilling", "PaymentMethod", "Region", "tenure",
         "MonthlyCharges", "TotalCharges"]
_ORDER = ", ".join(["logged_at"] + [f"{c} NULLS FIRST" for c in _REST])

DEDUPE_REQUEST_LOG_SQL = f"""
SELECT request_id, count(*)::BIGINT AS n_copies, make_timestamp(epoch_us(min(logged_at))) AS first_logged_at,
       make_timestamp(epoch_us(first(ts ORDER BY {_ORDER}))) AS ts,
       first(model_version ORDER BY {_ORDER}) AS model_version,
       first(client ORDER BY {_ORDER}) AS client,
       first(customerID ORDER BY {_ORDER}) AS customerID,
       first(tenure ORDER BY {_ORDER}) AS tenure,
       first(MonthlyCharges ORDER BY {_ORDER}) AS MonthlyCharges
FROM request_log GROUP BY request_id
"""

DEDUPE_REQUEST_STREAM_SQL = f"""
SELECT request_id,
       make_timestamp(epoch_us(first(ts ORDER BY {_ORDER}))) AS ts,
       make_timestamp(epoch_us(min(logged_at))) AS logged_at,
       first(model_version ORDER BY {_ORDER}) AS model_version,
       first(client ORDER BY {_ORDER}) AS client,
       first(customerID ORDER BY {_ORDER}) AS customerID,
       first(tenure ORDER BY {_ORDER}) AS tenure,
       first(MonthlyCharges ORDER BY {_ORDER}) AS MonthlyCharges
FROM request_log GROUP BY request_id
"""

REQUEST_VOLUME_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS hour_start, model_version, client, count(DISTINCT request_id)::BIGINT AS n_requests,
       count(*)::BIGINT AS n_rows, count(DISTINCT customerID)::BIGINT AS n_customers
FROM request_log GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {_DAY} AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 3600000000)::BIGINT AS n_late,
       max((epoch_us(logged_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM request_log GROUP BY ALL
"""

_TEXT = ["Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV", "Contract", "PaperlessBilling",
         "PaymentMethod", "Region", "TotalCharges"]


def _missing(c: str) -> str:
    if c in _TEXT:
        return f"{c} IS NULL OR regexp_matches({c}, '^\\s*$')"
    if c == "MonthlyCharges":
        return f"{c} IS NULL OR isnan({c})"
    return f"{c} IS NULL"


_FEATURES = ["SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV", "Contract",
             "PaperlessBilling", "PaymentMethod", "Region", "tenure", "MonthlyCharges", "TotalCharges"]

REQUEST_NULL_RATES_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT {_DAY} AS day, '{c}' AS feature, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {_missing(c)})::BIGINT AS n_missing, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS missing_rate FROM request_log GROUP BY 1"
    for c in _FEATURES
)

TOP_REQUESTING_CUSTOMERS_SQL = """
WITH per AS (SELECT customerID, count(DISTINCT request_id) AS n FROM request_log
             WHERE customerID IS NOT NULL GROUP BY customerID),
tot AS (SELECT count(DISTINCT request_id) AS t FROM request_log),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, customerID) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, customerID, n::BIGINT AS n_requests, n / t AS share
FROM ranked, tot WHERE rank <= 20
"""

SAMPLE_REQUESTS_SQL = """
SELECT request_id, make_timestamp(epoch_us(ts)) AS ts, customerID, tenure, MonthlyCharges FROM request_log
"""

STREAM_REQUEST_VOLUME_SQL = f"""
WITH b AS (SELECT {_HOUR} AS window_start, model_version FROM request_log),
closed AS (SELECT * FROM b WHERE window_start + INTERVAL 1 HOUR
                                 <= (SELECT make_timestamp(epoch_us(max(ts))) FROM request_log) - INTERVAL 1 HOUR)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, model_version, count(*)::BIGINT AS n_rows
FROM closed GROUP BY ALL
"""
