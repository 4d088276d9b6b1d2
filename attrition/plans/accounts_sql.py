"""Reference SQL (DuckDB dialect) for the account jobs, used to test them.

Each constant computes the same rows as the job of the same name, over
views named after the tables.
"""

# A plain decimal number with optional padding, sign, fraction and exponent.
_PLAIN = r"'^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$'"

_PARSED_TOTAL = (
    f"coalesce(CASE WHEN regexp_matches(TotalCharges, {_PLAIN}) "
    f"THEN TRY_CAST(regexp_extract(TotalCharges, {_PLAIN}, 1) AS DOUBLE) END, 0.0)"
)

COERCED_TOTAL_CHARGES_SQL = f"""
SELECT customerID, TotalCharges, {_PARSED_TOTAL} AS total_charges FROM accounts
"""

ENCODED_CHURN_LABEL_SQL = """
SELECT customerID, Churn, CAST(CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS label
FROM accounts
"""

_DISTINCT_ROWS = """
d AS (SELECT *, count(*) AS n_copies FROM accounts GROUP BY ALL),
ids AS (SELECT customerID, count(*) AS n_distinct FROM d GROUP BY customerID),
c AS (
  SELECT d.*, CASE WHEN ids.n_distinct > 1 THEN 'conflicting_id'
                   WHEN d.Churn IS NULL OR d.Churn NOT IN ('Yes', 'No') THEN 'bad_label' END AS reason
  FROM d JOIN ids ON d.customerID IS NOT DISTINCT FROM ids.customerID)
"""


_CLEAN_SELECT = f"""
SELECT customerID, SeniorCitizen, Partner, Dependents, PhoneService, InternetService, StreamingTV,
       Contract, PaperlessBilling, PaymentMethod, Region, tenure,
       CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
       TotalCharges, {_PARSED_TOTAL} AS total_charges,
       CAST(CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS label
FROM c WHERE reason IS NULL
"""

# The clean set as common table expressions ending in one named ``clean``.
CLEAN_SET_CTE = f"{_DISTINCT_ROWS.strip()},\nclean AS ({_CLEAN_SELECT})"

PARSED_TOTAL_CHARGES = _PARSED_TOTAL

CLEAN_TRAINING_ACCOUNTS_SQL = f"WITH {_DISTINCT_ROWS}{_CLEAN_SELECT}"

QUARANTINED_ACCOUNTS_SQL = f"""
WITH {_DISTINCT_ROWS}
SELECT customerID, Churn, reason, n_copies FROM c WHERE reason IS NOT NULL
"""

DUPLICATE_CUSTOMERS_SQL = """
WITH d AS (SELECT *, count(*) AS n_copies FROM accounts GROUP BY ALL)
SELECT customerID, sum(n_copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, count(*) > 1 AS conflicting
FROM d GROUP BY customerID HAVING sum(n_copies) >= 2
"""

LABEL_BALANCE_SQL = f"""
WITH {_DISTINCT_ROWS},
clean AS (SELECT CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label FROM c WHERE reason IS NULL)
SELECT CAST(label AS INTEGER) AS label, count(*)::BIGINT AS n_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY label
"""

_CATEGORICALS = ["SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV",
                 "Contract", "PaperlessBilling", "PaymentMethod", "Region"]

CHURN_RATE_BY_CATEGORY_SQL = f"""
WITH {_DISTINCT_ROWS},
clean AS (SELECT *, CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label FROM c WHERE reason IS NULL),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce(CAST({c} AS VARCHAR), 'nan') AS value, label FROM clean" for c in _CATEGORICALS)})
SELECT column_name, value, count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_churn, sum(label) / count(*) AS churn_rate
FROM long GROUP BY column_name, value
"""


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        blank = f"count(*) FILTER (WHERE regexp_matches({name}, '^\\s*$'))" if kind == "text" else "0"
        nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS n_null, ({blank})::BIGINT AS n_blank, "
            f"({nan})::BIGINT AS n_nan, count(DISTINCT {name})::BIGINT AS n_distinct FROM {table}"
        )
    return " UNION ALL ".join(parts)


_EXPORT_COLUMNS = (
    [("customerID", "text"), ("SeniorCitizen", "int")]
    + [(c, "text") for c in _CATEGORICALS[1:]]
    + [("tenure", "int"), ("MonthlyCharges", "double"), ("TotalCharges", "text")]
)

ACCOUNTS_QUALITY_PROFILE_SQL = (
    _profile("accounts", _EXPORT_COLUMNS + [("Churn", "text")]) + " UNION ALL " + _profile("accounts_drifted", _EXPORT_COLUMNS)
)

# Roles come from the column names alone: the id, the label, three numerics in
# a fixed order, and every other column categorical in table order.
SELECT_FEATURE_COLUMNS_SQL = """
WITH cols AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
         CASE column_name WHEN 'customerID' THEN 'id' WHEN 'Churn' THEN 'label'
              WHEN 'tenure' THEN 'numeric' WHEN 'MonthlyCharges' THEN 'numeric' WHEN 'TotalCharges' THEN 'numeric'
              ELSE 'categorical' END AS role
  FROM information_schema.columns WHERE table_name = 'accounts')
SELECT column_name, role, position,
       CAST(CASE role
              WHEN 'numeric' THEN CASE column_name WHEN 'tenure' THEN 1 WHEN 'MonthlyCharges' THEN 2 ELSE 3 END
              WHEN 'categorical' THEN 3 + row_number() OVER (PARTITION BY role = 'categorical' ORDER BY position)
            END AS INTEGER) AS feature_position
FROM cols
"""

# Required columns per export, matched by exact name; tenure and
# MonthlyCharges must be numeric, the others text or numeric.
CHECK_REQUIRED_COLUMNS_SQL = """
WITH req(table_name, column_name, required) AS (VALUES
  ('accounts', 'customerID', true), ('accounts', 'tenure', true), ('accounts', 'MonthlyCharges', true),
  ('accounts', 'TotalCharges', true), ('accounts', 'Churn', true),
  ('accounts_drifted', 'tenure', true), ('accounts_drifted', 'MonthlyCharges', true),
  ('accounts_drifted', 'TotalCharges', true), ('accounts_drifted', 'customerID', false),
  ('accounts_drifted', 'Churn', false)),
typed AS (
  SELECT table_name, column_name,
         data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%'
           AS numeric, data_type = 'VARCHAR' AS text
  FROM information_schema.columns)
SELECT r.table_name, r.column_name, r.required, t.column_name IS NOT NULL AS present,
       coalesce(t.numeric OR (t.text AND r.column_name NOT IN ('tenure', 'MonthlyCharges')), false) AS type_ok
FROM req r LEFT JOIN typed t ON t.table_name = r.table_name AND t.column_name = r.column_name
"""

_FEATURES = [
    "SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV", "Contract",
    "PaperlessBilling", "PaymentMethod", "Region", "tenure", "MonthlyCharges", "TotalCharges",
]
_CHANGED = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _FEATURES)

CUSTOMER_CHANGES_SQL = f"""WITH
before AS (SELECT DISTINCT customerID, {', '.join(_FEATURES)} FROM accounts WHERE customerID IS NOT NULL),
after AS (SELECT DISTINCT customerID, {', '.join(_FEATURES)} FROM accounts_drifted WHERE customerID IS NOT NULL),
twice AS (SELECT customerID FROM before GROUP BY ALL HAVING count(*) > 1
          UNION SELECT customerID FROM after GROUP BY ALL HAVING count(*) > 1),
compared AS (
  SELECT coalesce(b.customerID, a.customerID) AS customerID, b.customerID IS NULL AS added, a.customerID IS NULL AS missing,
         list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
  FROM before b FULL JOIN after a ON a.customerID = b.customerID
  WHERE coalesce(b.customerID, a.customerID) NOT IN (SELECT customerID FROM twice))
SELECT customerID, CASE WHEN added THEN 'added' WHEN missing THEN 'missing' WHEN len(changed) > 0 THEN 'changed' ELSE 'unchanged' END
       AS status, CASE WHEN added OR missing THEN [] ELSE changed END AS changed_columns
FROM compared UNION ALL SELECT customerID, 'ambiguous', [] FROM twice
"""
