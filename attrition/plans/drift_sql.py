"""Reference SQL (DuckDB dialect) for the drift jobs, used to test them.

Drift over windows is computed here the direct way -- on the dense grid of
every window and every bin seen for the feature, with running sums of the
earlier windows -- as an independent check of the sparse computation.
"""

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _bucket(width_us: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us(ts) / {width_us}) * {width_us} AS BIGINT))"


def _bin(value: str = "value") -> str:
    return (
        f"CASE WHEN {value} IS NULL OR isnan({value}) THEN -1 WHEN {value} < lo THEN 0 WHEN {value} > hi THEN 11 "
        f"WHEN hi = lo THEN 1 ELSE least(10, CAST(floor(({value} - lo) * 10 / (hi - lo)) AS INTEGER) + 1) END"
    )


def _feature_value(alias: str) -> str:
    return (
        f"CASE s.feature WHEN 'MonthlyCharges' THEN CAST({alias}.MonthlyCharges AS DOUBLE) "
        f"WHEN 'tenure' THEN CAST({alias}.tenure AS DOUBLE) END"
    )


_REQUESTS = f"""vals AS (
  SELECT DISTINCT s.feature, r.request_id, r.ts, {_feature_value('r')} AS value, s.lo, s.hi
  FROM request_log r, drift_settings s),
binned AS (SELECT feature, request_id, ts, {_bin()} AS bin FROM vals)"""

_BASELINE = f"""base_vals AS (SELECT s.feature, {_feature_value('a')} AS value, s.lo, s.hi FROM accounts a, drift_settings s),
base_hist AS (SELECT feature, {_bin()} AS bin, count(*) AS n FROM base_vals GROUP BY ALL)"""


def _jsd(source: str, keys: str) -> str:
    """Divergence per ``keys`` from rows with counts ``p`` and ``q`` per bin (all bins listed)."""
    return f"""SELECT {keys}, sum(p)::BIGINT AS p_total, sum(q)::BIGINT AS q_total,
       0.5 * sum(CASE WHEN p > 0 THEN (p / tp) * log2((p / tp) / ((p / tp + q / tq) / 2)) ELSE 0 END
               + CASE WHEN q > 0 THEN (q / tq) * log2((q / tq) / ((p / tp + q / tq) / 2)) ELSE 0 END) AS distance
FROM (SELECT *, sum(p) OVER (PARTITION BY {keys}) AS tp, sum(q) OVER (PARTITION BY {keys}) AS tq FROM {source})
WHERE tp > 0 AND tq > 0
GROUP BY {keys}"""


def _histograms(width_us: int) -> str:
    return f"""{_REQUESTS},
hist AS (SELECT {_bucket(width_us)} AS window_start, feature, bin, count(*) AS n
         FROM binned GROUP BY ALL)"""


def _over_windows(width_us: int) -> str:
    return f"""{_histograms(width_us)},
wins AS (SELECT DISTINCT window_start, feature FROM hist),
bins AS (SELECT DISTINCT feature, bin FROM hist),
grid AS (SELECT w.window_start, w.feature, b.bin, coalesce(h.n, 0) AS q
         FROM wins w JOIN bins b USING (feature) LEFT JOIN hist h USING (window_start, feature, bin)),
grid_p AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY feature, bin ORDER BY window_start
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS p FROM grid),
dist AS ({_jsd('grid_p', 'window_start, feature')})"""


WINDOW_HISTOGRAMS_SQL = f"""WITH {_histograms(_HOUR_US)}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, feature, CAST(bin AS INTEGER) AS bin, n::BIGINT AS n
FROM hist
"""

DRIFT_OVER_WINDOWS_SQL = f"""WITH {_over_windows(_HOUR_US)}
SELECT window_start, feature, q_total AS n_rows, p_total AS n_history, distance FROM dist
"""

DRIFT_ALERTS_SQL = f"""WITH {_over_windows(_HOUR_US)}
SELECT window_start, d.feature, distance, threshold, q_total AS n_rows
FROM dist d JOIN drift_settings s ON s.feature = d.feature WHERE distance > threshold
"""

DAILY_DRIFT_ALERTS_SQL = f"""WITH {_over_windows(_DAY_US)}
SELECT window_start, d.feature, distance, threshold, q_total AS n_rows
FROM dist d JOIN drift_settings s ON s.feature = d.feature WHERE distance > threshold
"""

_CLOSED = f"window_start + INTERVAL 1 HOUR <= (SELECT make_timestamp(epoch_us(max(ts))) FROM request_log) - INTERVAL 1 HOUR"

STREAM_WINDOW_HISTOGRAMS_SQL = f"SELECT * FROM ({WINDOW_HISTOGRAMS_SQL}) WHERE {_CLOSED}"

DRIFT_MONITOR_STREAM_SQL = f"SELECT * FROM ({DRIFT_ALERTS_SQL}) WHERE {_CLOSED}"

DRIFT_VS_TRAINING_BASELINE_SQL = f"""WITH {_REQUESTS}, {_BASELINE},
day_hist AS (SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, feature, bin, count(*) AS n
             FROM binned GROUP BY ALL),
days AS (SELECT DISTINCT day, feature FROM day_hist),
fixed AS (
  SELECT day, feature, bin, max(p) AS p, max(q) AS q FROM (
    SELECT d.day, d.feature, b.bin, b.n AS p, 0 AS q FROM days d JOIN base_hist b ON b.feature = d.feature
    UNION ALL SELECT day, feature, bin, 0, n FROM day_hist) GROUP BY ALL),
dist AS ({_jsd('fixed', 'day, feature')})
SELECT day, d.feature, q_total AS n_rows, distance, distance > threshold AS skewed
FROM dist d JOIN drift_settings s ON s.feature = d.feature
"""

TRAINING_SERVING_SKEW_SQL = f"""WITH {_REQUESTS}, {_BASELINE},
serve_hist AS (SELECT feature, bin, count(*) AS n FROM binned GROUP BY ALL),
both_hist AS (SELECT feature, bin, sum(p) AS p, sum(q) AS q FROM (
  SELECT feature, bin, n AS p, 0 AS q FROM base_hist UNION ALL SELECT feature, bin, 0, n FROM serve_hist) GROUP BY ALL),
dist AS ({_jsd('both_hist', 'feature')})
SELECT d.feature, p_total AS n_baseline, q_total AS n_serving, distance, distance > threshold AS skewed
FROM dist d JOIN drift_settings s ON s.feature = d.feature
"""

DRIFT_BETWEEN_EXPORTS_SQL = f"""WITH ranges AS (
  SELECT 'MonthlyCharges' AS feature,
         min(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS lo,
         max(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS hi FROM accounts
  UNION ALL SELECT 'tenure', CAST(min(tenure) AS DOUBLE), CAST(max(tenure) AS DOUBLE) FROM accounts),
vals AS (
  SELECT s.feature, 1 AS side, {_feature_value('a')} AS value, s.lo, s.hi FROM accounts a, ranges s
  UNION ALL
  SELECT s.feature, 2, {_feature_value('a')}, s.lo, s.hi FROM accounts_drifted a, ranges s),
counts AS (SELECT feature, {_bin()} AS bin, count(*) FILTER (WHERE side = 1) AS p, count(*) FILTER (WHERE side = 2) AS q
           FROM vals GROUP BY ALL),
dist AS ({_jsd('counts', 'feature')})
SELECT r.feature, r.lo, r.hi, p_total AS n_baseline, q_total AS n_current, distance, distance > 0.3 AS alert
FROM dist d JOIN ranges r ON r.feature = d.feature
"""

_CATEGORICALS = ["SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV",
                 "Contract", "PaperlessBilling", "PaymentMethod", "Region"]

CATEGORICAL_DRIFT_BETWEEN_EXPORTS_SQL = f"""WITH vals AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, 1 AS side, CAST({c} AS VARCHAR) AS value FROM accounts UNION ALL "
      f"SELECT '{c}', 2, CAST({c} AS VARCHAR) FROM accounts_drifted" for c in _CATEGORICALS)}),
counts AS (SELECT column_name, value, count(*) FILTER (WHERE side = 1) AS p, count(*) FILTER (WHERE side = 2) AS q
           FROM vals GROUP BY ALL),
dist AS ({_jsd('counts', 'column_name')}),
sizes AS (SELECT column_name, count(*)::BIGINT AS n_values, count(*) FILTER (WHERE p = 0)::BIGINT AS n_new
          FROM counts GROUP BY column_name)
SELECT column_name, n_values, n_new, distance FROM sizes JOIN dist USING (column_name)
"""

# Hourly runs by time of logging: each request counts in the run that covers its first copy.
SCHEDULED_DRIFT_MONITOR_SQL = f"""WITH first AS (
  SELECT s.feature, {_feature_value('r')} AS value, min(r.logged_at) AS ts, any_value(s.lo) AS lo, any_value(s.hi) AS hi
  FROM request_log r, drift_settings s GROUP BY s.feature, r.request_id, r.ts, value),
binned AS (SELECT feature, ts, {_bin()} AS bin FROM first),
hist AS (SELECT {_bucket(_HOUR_US)} + INTERVAL 1 HOUR AS window_start, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
{_over_windows(_HOUR_US).split('FROM binned GROUP BY ALL),', 1)[1]}
SELECT h.run_at, h.feature, h.n_rows, coalesce(d.p_total, 0)::BIGINT AS n_history, d.distance,
       coalesce(d.distance > s.threshold, false) AS alert
FROM (SELECT window_start AS run_at, feature, sum(n)::BIGINT AS n_rows FROM hist GROUP BY ALL) h
LEFT JOIN dist d ON d.window_start = h.run_at AND d.feature = h.feature
JOIN drift_settings s ON s.feature = h.feature
WHERE h.run_at <= (SELECT max(logged_at) FROM request_log)
"""
