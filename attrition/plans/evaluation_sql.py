"""Reference SQL (DuckDB dialect) for the stand-in metric jobs, used to test them."""

from attrition.plans.accounts_sql import CLEAN_SET_CTE

# The stand-in churn score: base points plus points for a monthly or one-year
# contract, a short tenure and a high bill, over 100.
_STANDIN = """(3 + CASE WHEN Contract = 'Month-to-month' THEN 25 ELSE 0 END
    + CASE WHEN Contract = 'One year' THEN 5 ELSE 0 END
    + CASE WHEN tenure < 18 THEN 45 ELSE 0 END
    + CASE WHEN MonthlyCharges > 80 AND NOT isnan(MonthlyCharges) THEN 20 ELSE 0 END) / 100.0"""

_ROWS = f"""{CLEAN_SET_CTE},
scored AS (SELECT customerID, CAST({_STANDIN} AS DOUBLE) AS score, label FROM clean),
rows AS (SELECT customerID, score, CAST(score > 0.5 AS INTEGER) AS pred, label FROM scored),
cm AS (SELECT count(*) FILTER (WHERE pred = 1 AND label = 1)::BIGINT AS tp,
              count(*) FILTER (WHERE pred = 1 AND label = 0)::BIGINT AS fp,
              count(*) FILTER (WHERE pred = 0 AND label = 1)::BIGINT AS fn,
              count(*) FILTER (WHERE pred = 0 AND label = 0)::BIGINT AS tn FROM rows),
rates AS (SELECT *, tp + fp + fn + tn AS n,
                 coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
                 coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
                 coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
                 coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1 FROM cm),
per_score AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
              FROM rows GROUP BY score),
below AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                      AS neg_below,
                    coalesce(sum(pos) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                      AS pos_below FROM per_score),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
               sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM below)"""

PREDICT_LABEL_SQL = f"WITH {_ROWS}\nSELECT customerID, score, pred, label FROM rows"
CONFUSION_COUNTS_SQL = f"WITH {_ROWS}\nSELECT tp, fp, fn, tn, n FROM rates"
ACCURACY_SQL = f"WITH {_ROWS}\nSELECT accuracy FROM rates"
PRECISION_SQL = f"WITH {_ROWS}\nSELECT precision FROM rates"
RECALL_SQL = f"WITH {_ROWS}\nSELECT recall FROM rates"
F1_SQL = f"WITH {_ROWS}\nSELECT f1 FROM rates"
ROC_AUC_SQL = f"WITH {_ROWS}\nSELECT auc, n_pos, n_neg FROM auc"
ROC_CURVE_POINTS_SQL = f"""WITH {_ROWS},
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per_score)
SELECT score AS threshold, CASE WHEN p > 0 THEN (p - pos_below) / p END AS tpr,
       CASE WHEN n > 0 THEN (n - neg_below) / n END AS fpr
FROM below, tot
"""
QUALITY_GATE_SQL = f"""WITH {_ROWS}
SELECT t.auc_threshold, auc.auc, rates.f1, coalesce(auc.auc > t.auc_threshold, false) AS approved
FROM (VALUES (0.70::DOUBLE), (0.85::DOUBLE)) t(auc_threshold), auc, rates
"""
RUN_METRICS_SQL = f"""WITH {_ROWS}
SELECT 'standin-run' AS run_name, kind, name, value_num, value_str FROM (
  SELECT 'param' AS kind, 'learning_rate' AS name, 0.1::DOUBLE AS value_num, NULL::VARCHAR AS value_str
  UNION ALL SELECT 'param', 'max_depth', 5.0, NULL
  UNION ALL SELECT 'param', 'n_estimators', 100.0, NULL
  UNION ALL SELECT 'param', 'objective', NULL, 'binary:logistic'
  UNION ALL SELECT 'metric', 'accuracy', accuracy, NULL FROM rates
  UNION ALL SELECT 'metric', 'precision', precision, NULL FROM rates
  UNION ALL SELECT 'metric', 'recall', recall, NULL FROM rates
  UNION ALL SELECT 'metric', 'f1_score', f1, NULL FROM rates
  UNION ALL SELECT 'metric', 'auc', auc, NULL FROM auc)
"""
SCORE_DRIFTED_STANDIN_SQL = f"""
SELECT row_number() OVER () AS row_number, customerID, CAST({_STANDIN} AS DOUBLE) AS score,
       CAST({_STANDIN} > 0.5 AS INTEGER) AS pred
FROM accounts_drifted
"""
