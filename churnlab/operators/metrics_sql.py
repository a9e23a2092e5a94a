"""Result SQL (DuckDB) for the metric queries over the stand-in scores."""

from churnlab.operators.cohort import EXPIRY_COHORT_FEATURE_EXPORT_SQL

_SCORED = f"""scored AS (
  SELECT msno, is_churn AS y,
         1.0 / (1.0 + exp(feature_discount_mean / 50.0 + 2.0 * feature_autorenew - 1.0
                          + avg_num_unq / 30.0)) AS p
  FROM ({EXPIRY_COHORT_FEATURE_EXPORT_SQL})),
pred AS (SELECT *, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS yhat FROM scored)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED},
cells AS (SELECT a AS actual, b AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) z(b))
SELECT actual, predicted, count(pred.msno) AS n,
       count(pred.msno) / (SELECT count(*) FROM pred) AS share
FROM cells LEFT JOIN pred ON pred.y = cells.actual AND pred.yhat = cells.predicted
GROUP BY actual, predicted
"""

CHURN_CLASS_METRICS_SQL = f"""
WITH {_SCORED},
c AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp,
             count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn,
             count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn FROM pred)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM c
"""

ROC_CURVE_AUC_SQL = f"""
WITH {_SCORED},
c AS (SELECT p AS threshold, count(*) FILTER (WHERE y = 1) AS pos,
             count(*) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY p),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
pts AS (SELECT threshold, sum(neg) OVER (ORDER BY threshold DESC) / N AS fpr,
               sum(pos) OVER (ORDER BY threshold DESC) / P AS tpr FROM c, t
        UNION ALL SELECT NULL, 0.0, 0.0),
seg AS (SELECT *, (fpr - lag(fpr) OVER o) * (tpr + lag(tpr) OVER o) / 2 AS area
        FROM pts WINDOW o AS (ORDER BY fpr, tpr, threshold DESC NULLS FIRST))
SELECT threshold, fpr, tpr, sum(area) OVER () AS auc FROM seg
"""

LOG_LOSS_SQL = f"""
WITH {_SCORED}
SELECT count(*) AS n,
       -avg(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
            + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss
FROM scored
"""
