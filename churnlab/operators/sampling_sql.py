"""Result SQL (DuckDB) for the split and sampling queries.

The draw is the same md5-based uniform as
:func:`churnlab.functions.draws.uniform` with seed 42.
"""

from churnlab.functions.draws import uniform_sql

_U = uniform_sql("msno", 42)

USER_HOLDOUT_SPLIT_SQL = f"""
WITH users AS (SELECT msno, is_churn, {_U} AS u FROM churn_labels
               WHERE msno IN (SELECT msno FROM members)),
n AS (SELECT count(*) AS n FROM users),
sizes AS (SELECT ceil(0.2 * n)::BIGINT AS test,
                 ceil(0.2 * (n - ceil(0.2 * n)))::BIGINT AS val FROM n),
ranked AS (SELECT *, row_number() OVER (ORDER BY u, msno) AS r FROM users)
SELECT msno, CASE WHEN r <= test THEN 'test' WHEN r <= test + val THEN 'val' ELSE 'train' END
         AS split, is_churn
FROM ranked, sizes
"""

UNDERSAMPLED_USER_SET_SQL = f"""
WITH c AS (SELECT is_churn, count(*) AS n FROM churn_labels GROUP BY is_churn),
mino AS (SELECT is_churn AS k, n FROM c ORDER BY n, is_churn LIMIT 1),
majo AS (SELECT is_churn AS k, n FROM c ORDER BY n DESC, is_churn DESC LIMIT 1),
ranked AS (SELECT msno, is_churn,
                  row_number() OVER (ORDER BY {_U}, msno) AS r
           FROM churn_labels WHERE is_churn = (SELECT k FROM majo))
SELECT msno, is_churn FROM churn_labels WHERE is_churn = (SELECT k FROM mino)
UNION ALL
SELECT msno, is_churn FROM ranked
WHERE r <= least((SELECT n FROM majo), (SELECT n FROM mino))
  AND (SELECT k FROM mino) <> (SELECT k FROM majo)
"""

SPLIT_AUDIT_SQL = f"""
WITH a AS ({USER_HOLDOUT_SPLIT_SQL}),
t AS (
  SELECT 'labels' AS table_name, msno FROM churn_labels
  UNION ALL SELECT 'members', msno FROM members
  UNION ALL SELECT 'user_logs', msno FROM user_logs
  UNION ALL SELECT 'payment_txns', msno FROM payment_txns),
per_user AS (SELECT table_name, split, msno, count(*) AS rows, max(is_churn) AS is_churn
             FROM t JOIN a USING (msno) GROUP BY ALL),
agg AS (SELECT table_name, split, sum(rows)::BIGINT AS rows, count(*) AS users,
               avg(is_churn) AS churn_share FROM per_user GROUP BY ALL),
grid AS (SELECT * FROM (VALUES ('labels'), ('members'), ('user_logs'), ('payment_txns')) x(table_name),
                       (VALUES ('train'), ('val'), ('test')) y(split))
SELECT grid.table_name, grid.split, coalesce(rows, 0) AS rows, coalesce(users, 0) AS users,
       churn_share
FROM grid LEFT JOIN agg USING (table_name, split)
"""

ALIGNED_USER_TABLES_SQL = """
WITH users AS (SELECT msno FROM churn_labels WHERE msno IN (SELECT msno FROM members)),
t AS (
  SELECT 'labels' AS table_name, msno FROM churn_labels
  UNION ALL SELECT 'members', msno FROM members
  UNION ALL SELECT 'user_logs', msno FROM user_logs
  UNION ALL SELECT 'payment_txns', msno FROM payment_txns)
SELECT table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE msno IN (SELECT msno FROM users)) AS rows_after,
       count(DISTINCT msno) FILTER (WHERE msno IN (SELECT msno FROM users)) AS users_after
FROM t GROUP BY table_name
"""

ENCODED_MEMBER_FEATURES_SQL = f"""
WITH a AS ({USER_HOLDOUT_SPLIT_SQL}),
m AS (
  SELECT msno,
         first(city ORDER BY registration_init_time, city, registered_via, bd, gender NULLS LAST)
           AS city,
         first(bd ORDER BY registration_init_time, city, registered_via, bd, gender NULLS LAST) AS bd,
         first(gender ORDER BY registration_init_time, city, registered_via, bd, gender NULLS LAST)
           AS gender,
         first(registered_via ORDER BY registration_init_time, city, registered_via, bd,
               gender NULLS LAST) AS registered_via,
         date_diff('day', strptime(CAST(min(registration_init_time) AS VARCHAR), '%Y%m%d')::DATE,
                   DATE '2017-01-31') AS register_days
  FROM members GROUP BY msno),
j AS (SELECT a.msno, a.split, m.* EXCLUDE (msno),
             CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'unknown' ELSE lower(trim(gender))
             END AS g FROM a JOIN m USING (msno)),
s AS (SELECT avg(bd) AS bm, stddev_pop(bd) AS bs, avg(register_days) AS rm,
             stddev_pop(register_days) AS rs FROM j WHERE split = 'train')
SELECT msno, split,
       (g = 'male')::INT AS gender_male, (g = 'unknown')::INT AS gender_unknown,
       {", ".join(f"coalesce(registered_via = {v}, false)::INT AS registered_via_{v}" for v in (4, 7, 9, 13))},
       {", ".join(f"coalesce(city = {c}, false)::INT AS city_{c}" for c in range(3, 23))},
       CASE WHEN bs > 0 THEN (bd - bm) / bs ELSE 0.0 END AS bd_z,
       CASE WHEN rs > 0 THEN (register_days - rm) / rs ELSE 0.0 END AS register_days_z
FROM j, s
"""
