"""Result SQL (DuckDB) for the descriptive statistics, over the tables
as views.  Quantiles use ``quantile_cont``: linear interpolation between
order statistics, as the Spark operators do."""

_D = "strptime(CAST({} AS VARCHAR), '%Y%m%d')::DATE"


def _profile(table: str, cols: list[tuple[str, str, bool]]) -> str:
    parts = []
    for i, (c, t, num) in enumerate(cols):
        if num:
            stats = (f"min({c})::DOUBLE, quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), "
                     f"quantile_cont({c}, 0.75), avg({c}), max({c})::DOUBLE")
        else:
            stats = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        parts.append(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
                     f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                     f"{stats} FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile("members", [
    ("msno", "string", False), ("city", "int", True), ("bd", "int", True),
    ("gender", "string", False), ("registered_via", "int", True),
    ("registration_init_time", "int", True)])

VALUE_FREQUENCIES_SQL = """
WITH l AS (
  SELECT 'is_churn' AS column_name, CAST(is_churn AS VARCHAR) AS value, 'labels' AS t FROM churn_labels
  UNION ALL SELECT 'gender', gender, 'members' FROM members
  UNION ALL SELECT 'city', CAST(city AS VARCHAR), 'members' FROM members
  UNION ALL SELECT 'registered_via', CAST(registered_via AS VARCHAR), 'members' FROM members
  UNION ALL SELECT 'payment_method_id', CAST(payment_method_id AS VARCHAR), 'p' FROM payment_txns
  UNION ALL SELECT 'payment_plan_days', CAST(payment_plan_days AS VARCHAR), 'p' FROM payment_txns
  UNION ALL SELECT 'plan_list_price', CAST(plan_list_price AS VARCHAR), 'p' FROM payment_txns
  UNION ALL SELECT 'actual_amount_paid', CAST(actual_amount_paid AS VARCHAR), 'p' FROM payment_txns)
SELECT column_name, value, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
FROM l GROUP BY column_name, value
"""

MEMBER_CROSSTAB_SQL = """
SELECT CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'unknown' ELSE lower(trim(gender)) END
         AS gender, city, registered_via, c.is_churn, count(*) AS n
FROM members m LEFT JOIN churn_labels c USING (msno)
GROUP BY ALL
"""

USER_BEHAVIOUR_BY_CLASS_SQL = """
WITH lg AS (SELECT msno, count(*) AS log_rows, avg(num_unq) AS mean_num_unq,
                   quantile_cont(num_unq, 0.5) AS median_num_unq,
                   avg(total_secs) AS mean_total_secs,
                   quantile_cont(total_secs, 0.5) AS median_total_secs
            FROM user_logs GROUP BY msno),
p AS (SELECT msno, sum(actual_amount_paid) AS total_paid,
             avg(payment_plan_days) AS mean_plan_days FROM payment_txns GROUP BY msno)
SELECT c.msno, c.is_churn, coalesce(lg.log_rows, 0) AS log_rows, mean_num_unq, median_num_unq,
       mean_total_secs, median_total_secs, total_paid, mean_plan_days
FROM churn_labels c LEFT JOIN lg USING (msno) LEFT JOIN p USING (msno)
"""

BOXPLOT_STATS_SQL = """
WITH v AS (SELECT c.is_churn, avg(l.total_secs) AS v
           FROM user_logs l JOIN churn_labels c USING (msno) GROUP BY c.msno, c.is_churn),
q AS (SELECT is_churn, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY is_churn)
SELECT q.is_churn, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (is_churn)
GROUP BY q.is_churn, n, q1, median, q3
"""

VALUE_HISTOGRAMS_SQL = """
SELECT 'bd' AS histogram, floor(bd)::DOUBLE AS bin_start, count(*) AS n
FROM members WHERE bd > 0 AND bd < 100 GROUP BY 2
UNION ALL
SELECT 'registration_year', floor(registration_init_time / 10000)::DOUBLE, count(*)
FROM members GROUP BY 2
UNION ALL
SELECT 'rows_per_user', rows::DOUBLE, count(*)
FROM (SELECT msno, count(*) AS rows FROM user_logs GROUP BY msno) GROUP BY 2
UNION ALL
SELECT 'log10_secs', 0.1 * floor(log10(total_secs) / 0.1), count(*)
FROM user_logs WHERE total_secs > 0 AND total_secs < 1e5 GROUP BY 2
"""

_AGES = """(SELECT c.is_churn, m.bd FROM members m JOIN churn_labels c USING (msno)
            WHERE m.bd > 0 AND m.bd < 100)"""

KERNEL_DENSITY_BY_CLASS_SQL = f"""
WITH a AS {_AGES},
s AS (SELECT is_churn, min(bd) - 3.0 AS lo, max(bd) + 3.0 AS hi, count(*) AS n FROM a GROUP BY 1),
g AS (SELECT is_churn, n, k AS point, lo + (hi - lo) * k / 511.0 AS x
      FROM s, range(0, 512) r(k))
SELECT g.is_churn, g.point::INT AS point, g.x,
       sum(exp(-((g.x - a.bd) ^ 2) / 2)) / (g.n * sqrt(2 * pi())) AS density
FROM g JOIN a USING (is_churn)
GROUP BY g.is_churn, g.point, g.x, g.n
"""

AGE_ECDF_BY_CLASS_SQL = f"""
WITH c AS (SELECT is_churn, bd, count(*) AS n FROM {_AGES} GROUP BY ALL)
SELECT is_churn, bd, n,
       sum(n) OVER (PARTITION BY is_churn ORDER BY bd) / sum(n) OVER (PARTITION BY is_churn)
         AS cum_share
FROM c
"""

DAILY_VOLUME_SEASONALITY_SQL = f"""
WITH s AS (
  SELECT 'registrations' AS series, try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d')::DATE AS d
  FROM members
  UNION ALL SELECT 'payments', try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE FROM payment_txns
  UNION ALL SELECT 'expiries', try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')::DATE
  FROM payment_txns
  UNION ALL SELECT 'logs', try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE FROM user_logs),
s2 AS (SELECT * FROM s WHERE d IS NOT NULL),
span AS (SELECT series, min(d) AS lo, max(d) AS hi FROM s2 GROUP BY series)
SELECT series, 'day' AS period_type, strftime(d, '%Y-%m-%d') AS period, count(*) AS n
FROM s2 GROUP BY ALL
UNION ALL
SELECT series, 'weekday', strftime(d, '%a'), count(*) FROM s2 GROUP BY ALL
UNION ALL
SELECT s2.series, 'month', strftime(d, '%b'), count(*)
FROM s2 JOIN span USING (series)
WHERE make_date(year(d), 1, 1) >= lo AND make_date(year(d), 12, 31) <= hi
GROUP BY ALL
"""

PRICE_DISCREPANCY_REPORT_SQL = """
SELECT plan_list_price - actual_amount_paid AS diff, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER () AS pct,
       (plan_list_price - actual_amount_paid) * count(*) AS diff_total
FROM payment_txns GROUP BY 1
"""

MEDIAN_AGE_GRID_SQL = """
SELECT city, registered_via, count(*) AS n, quantile_cont(bd, 0.5) AS median_bd
FROM members WHERE bd > 0 AND bd < 100 GROUP BY ALL
"""

ACTIVITY_VS_PAYMENT_PROFILE_SQL = """
WITH ct AS (SELECT msno, count(*) AS ct FROM user_logs GROUP BY msno),
v AS (SELECT m.registered_via, p.payment_method_id, p.is_auto_renew, ct.ct AS v
      FROM ct JOIN churn_labels c USING (msno) JOIN payment_txns p USING (msno)
           JOIN members m USING (msno)
      WHERE m.registered_via <> 13),
q AS (SELECT registered_via, payment_method_id, is_auto_renew, count(*) AS n,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.registered_via, q.payment_method_id, q.is_auto_renew, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (registered_via, payment_method_id, is_auto_renew)
GROUP BY ALL
"""

OUTLIER_COUNTS_SQL = """
SELECT 'age_invalid' AS rule, count(*) FILTER (WHERE bd <= 0 OR bd > 100) AS n,
       count(*) FILTER (WHERE bd <= 0 OR bd > 100) / count(*) AS share FROM members
UNION ALL
SELECT 'age_kept', count(*) FILTER (WHERE bd > 10 AND bd < 100),
       count(*) FILTER (WHERE bd > 10 AND bd < 100) / count(*) FROM members
UNION ALL
SELECT 'secs_kept', count(*) FILTER (WHERE abs(total_secs) < 1e5),
       count(*) FILTER (WHERE abs(total_secs) < 1e5) / count(*) FROM user_logs
UNION ALL
SELECT 'secs_extreme', count(*) FILTER (WHERE abs(total_secs) > 1e10),
       count(*) FILTER (WHERE abs(total_secs) > 1e10) / count(*) FROM user_logs
"""

PLAN_PRICE_CATALOG_SQL = """
SELECT payment_plan_days, plan_list_price, actual_amount_paid, count(*) AS payments,
       count(DISTINCT msno) AS users, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM payment_txns GROUP BY ALL
"""

TOP_ACTIVE_USERS_SQL = """
SELECT row_number() OVER (ORDER BY log_rows DESC, msno) AS rank, msno, log_rows
FROM (SELECT msno, count(*) AS log_rows FROM user_logs
      WHERE msno IN (SELECT msno FROM members WHERE registration_init_time < 20160101)
      GROUP BY msno)
ORDER BY log_rows DESC, msno LIMIT 1000
"""

UNKNOWN_MEMBER_KEYS_SQL = """
WITH p AS (SELECT msno, count(*) AS payment_rows FROM payment_txns GROUP BY msno),
l AS (SELECT msno, count(*) AS log_rows FROM user_logs GROUP BY msno)
SELECT msno, coalesce(payment_rows, 0) AS payment_rows, coalesce(log_rows, 0) AS log_rows
FROM p FULL OUTER JOIN l USING (msno)
WHERE msno NOT IN (SELECT msno FROM members)
"""

USER_HISTORY_LOOKUP_SQL = """
WITH k AS (SELECT min(msno) AS msno FROM members)
SELECT 'members' AS source, registration_init_time AS event_date,
       to_json({'city': city, 'bd': bd, 'gender': gender, 'registered_via': registered_via})::VARCHAR
         AS detail
FROM members WHERE msno = (SELECT msno FROM k)
UNION ALL
SELECT 'payment_txns', transaction_date,
       to_json({'payment_method_id': payment_method_id, 'payment_plan_days': payment_plan_days,
                'plan_list_price': plan_list_price, 'actual_amount_paid': actual_amount_paid,
                'is_auto_renew': is_auto_renew, 'membership_expire_date': membership_expire_date,
                'is_cancel': is_cancel})::VARCHAR
FROM payment_txns WHERE msno = (SELECT msno FROM k)
UNION ALL
SELECT 'user_logs', date,
       to_json({'num_25': num_25, 'num_50': num_50, 'num_75': num_75, 'num_985': num_985,
                'num_100': num_100, 'num_unq': num_unq, 'total_secs': total_secs})::VARCHAR
FROM user_logs WHERE msno = (SELECT msno FROM k)
"""

PLAUSIBLE_ROWS_EXPORT_SQL = """
SELECT 'members' AS source, * FROM members WHERE bd > 10 AND bd < 100
UNION ALL BY NAME
SELECT 'user_logs' AS source, * FROM user_logs WHERE abs(total_secs) < 100000
"""
