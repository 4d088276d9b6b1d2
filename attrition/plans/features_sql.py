"""Reference SQL (DuckDB dialect) for the split and preprocessing jobs, used to test them.

The split is reproduced exactly: within each class rows are ordered by the
MD5 of ``'42:<customerID>'`` and the first ``quota`` rows go to test. The last
row of each category value comes after all others.
"""

from attrition.plans.accounts_sql import CLEAN_SET_CTE, PARSED_TOTAL_CHARGES

# Categorical columns of the export, in table order.
CATEGORICALS = ["SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV",
                "Contract", "PaperlessBilling", "PaymentMethod", "Region"]
NUMERIC_SORTED = {"SeniorCitizen"}


def _long_values(source: str, keys: str) -> str:
    parts = [
        f"SELECT {keys}, '{c}' AS column_name, {i} AS col_order, "
        f"{f'CAST({c} AS DOUBLE)' if c in NUMERIC_SORTED else 'CAST(NULL AS DOUBLE)'} AS sort_num, "
        f"CAST({c} AS VARCHAR) AS text FROM {source}"
        for i, c in enumerate(CATEGORICALS)
    ]
    return "\n  UNION ALL ".join(parts)


_SPLIT_CTE = f"""{CLEAN_SET_CTE},
cls AS (SELECT label, count(*) AS n FROM clean GROUP BY label),
tot AS (SELECT CAST(ceil(sum(n) * 0.2) AS BIGINT) AS n_test FROM cls),
fl AS (SELECT label, n, CAST(floor(n * 0.2) AS BIGINT) AS base, n * 0.2 - floor(n * 0.2) AS frac FROM cls),
rk AS (SELECT *, row_number() OVER (ORDER BY frac DESC, label) AS r FROM fl),
quota AS (SELECT label, n, base + CASE WHEN r <= (SELECT n_test FROM tot) - (SELECT sum(base) FROM fl)
                                  THEN 1 ELSE 0 END AS q FROM rk),
c_long AS ({_long_values('clean', 'customerID')}),
held AS (SELECT DISTINCT arg_max(customerID, md5('42:' || customerID) || customerID) AS customerID
         FROM c_long GROUP BY column_name, text),
marked AS (SELECT clean.*, customerID IN (SELECT customerID FROM held) AS is_held FROM clean),
ranked AS (SELECT * EXCLUDE (is_held),
                  row_number() OVER (PARTITION BY label ORDER BY is_held, md5('42:' || customerID), customerID) AS pos
           FROM marked),
assigned AS (SELECT ranked.* EXCLUDE (pos), CASE WHEN pos <= q THEN 'test' ELSE 'train' END AS split
             FROM ranked JOIN quota USING (label)),
train AS (SELECT * FROM assigned WHERE split = 'train')"""

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT_CTE}\nSELECT customerID, label, split FROM assigned"

SPLIT_CLASS_COUNTS_SQL = f"""WITH {_SPLIT_CTE}
SELECT split, label, count(*)::BIGINT AS n_rows,
       sum(count(*) FILTER (WHERE label = 1)) OVER (PARTITION BY split) / sum(count(*)) OVER (PARTITION BY split)
         AS churn_rate
FROM assigned GROUP BY split, label
"""


def _scaler(source: str) -> str:
    return f"""s_long AS (
  SELECT 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM {source}
  UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM {source}
  UNION ALL SELECT 'TotalCharges', total_charges FROM {source}),
stats AS (
  SELECT feature, count(x)::BIGINT AS n, avg(x) AS mean,
         CASE WHEN stddev_pop(x) = 0 OR stddev_pop(x) IS NULL THEN 1.0 ELSE stddev_pop(x) END AS scale
  FROM s_long GROUP BY feature)"""


def _vocab(source: str) -> str:
    return f"""v_long AS ({_long_values(source, 'NULL AS k')}),
v_distinct AS (SELECT DISTINCT column_name, col_order, sort_num, text FROM v_long),
vocab AS (
  SELECT column_name, col_order, text, coalesce(text, 'nan') AS value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY text IS NULL, sort_num, text) AS INTEGER)
           AS position
  FROM v_distinct),
feats AS (
  SELECT column_name, col_order, position, text, column_name || '_' || value AS feature_name
  FROM vocab WHERE position > 1)"""


FIT_SCALER_SQL = f"WITH {CLEAN_SET_CTE},\n{_scaler('clean')}\nSELECT feature, n, mean, scale FROM stats"

_Z = "(CAST({x} AS DOUBLE) - (SELECT mean FROM stats WHERE feature = '{f}')) / (SELECT scale FROM stats WHERE feature = '{f}')"

APPLY_SCALER_SQL = f"""WITH {CLEAN_SET_CTE},
{_scaler('clean')}
SELECT customerID,
       {_Z.format(x='tenure', f='tenure')} AS tenure_z,
       {_Z.format(x='CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END', f='MonthlyCharges')}
         AS MonthlyCharges_z,
       {_Z.format(x=PARSED_TOTAL_CHARGES, f='TotalCharges')} AS TotalCharges_z
FROM accounts_drifted
"""

FIT_VOCABULARY_SQL = f"""WITH {CLEAN_SET_CTE},
{_vocab('clean')}
SELECT column_name, value, position, position = 1 AS dropped,
       CASE WHEN position > 1 THEN column_name || '_' || value END AS feature_name
FROM vocab
"""

_MANIFEST = """manifest AS (
  SELECT 1 AS position, 'tenure' AS name, 'numeric' AS kind, 'tenure' AS source_column
  UNION ALL SELECT 2, 'MonthlyCharges', 'numeric', 'MonthlyCharges'
  UNION ALL SELECT 3, 'TotalCharges', 'numeric', 'TotalCharges'
  UNION ALL SELECT CAST(3 + row_number() OVER (ORDER BY col_order, position) AS INTEGER), feature_name, 'indicator',
                   column_name FROM feats)"""

FEATURE_MANIFEST_SQL = f"""WITH {CLEAN_SET_CTE},
{_vocab('clean')},
{_MANIFEST}
SELECT CAST(position AS INTEGER) AS position, name, kind, source_column FROM manifest
"""

ONE_HOT_STRICT_SQL = f"""WITH {CLEAN_SET_CTE},
{_vocab('clean')},
rows_long AS ({_long_values('clean', 'customerID')})
SELECT r.customerID, f.feature_name AS feature,
       CASE WHEN r.text IS NOT DISTINCT FROM f.text THEN 1.0 ELSE 0.0 END AS value
FROM rows_long r JOIN feats f USING (column_name)
"""

ONE_HOT_LENIENT_SQL = f"""WITH {CLEAN_SET_CTE},
{_vocab('clean')},
drifted AS (SELECT *, row_number() OVER () AS row_number FROM accounts_drifted),
rows_long AS ({_long_values('drifted', 'row_number')})
SELECT r.row_number, f.feature_name AS feature,
       CASE WHEN r.text IS NOT DISTINCT FROM f.text THEN 1.0 ELSE 0.0 END AS value
FROM rows_long r JOIN feats f USING (column_name)
"""

UNSEEN_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_SET_CTE},
{_vocab('clean')},
drifted_long AS ({_long_values('accounts_drifted', "'accounts_drifted' AS source")}),
log_long AS ({_long_values('request_log', "'request_log' AS source")}),
all_long AS (SELECT * FROM drifted_long UNION ALL SELECT * FROM log_long)
SELECT a.source, a.column_name, coalesce(a.text, 'nan') AS value, count(*)::BIGINT AS n_rows
FROM all_long a
WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = a.column_name AND v.text IS NOT DISTINCT FROM a.text)
GROUP BY a.source, a.column_name, a.text
"""

FIT_PREPROCESSOR_SQL = f"""WITH {_SPLIT_CTE},
{_scaler('train')},
{_vocab('train')}
SELECT 'scale' AS kind, feature AS column_name, NULL::VARCHAR AS value, NULL::INTEGER AS position,
       NULL::BOOLEAN AS dropped, mean, scale FROM stats
UNION ALL
SELECT 'category', column_name, value, position, position = 1, NULL::DOUBLE, NULL::DOUBLE FROM vocab
"""

_NUMERIC_VALUES = {
    "tenure": "CAST(a.tenure AS DOUBLE)",
    "MonthlyCharges": "a.MonthlyCharges",
    "TotalCharges": "a.total_charges",
}

PREPROCESS_SPLITS_SQL = f"""WITH {_SPLIT_CTE},
{_scaler('train')},
{_vocab('train')},
numeric AS (
  {" UNION ALL ".join(
      f"SELECT a.customerID, a.split, '{f}' AS feature, coalesce(({x} - s.mean) / s.scale, 0.0) AS value "
      f"FROM assigned a JOIN stats s ON s.feature = '{f}'" for f, x in _NUMERIC_VALUES.items())}),
rows_long AS ({_long_values('assigned', 'customerID, split')}),
indicators AS (
  SELECT r.customerID, r.split, f.feature_name AS feature,
         CASE WHEN r.text IS NOT DISTINCT FROM f.text THEN 1.0 ELSE 0.0 END AS value
  FROM rows_long r JOIN feats f USING (column_name))
SELECT customerID, split, feature, value FROM numeric
UNION ALL SELECT customerID, split, feature, value FROM indicators
"""
