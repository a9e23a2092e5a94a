"""Result SQL (DuckDB) for the sequence queries, over the tables as views."""

_M = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]
_D = "strptime(CAST({} AS VARCHAR), '%Y%m%d')::DATE"


def _floored(cols=_M) -> str:
    return ", ".join(f"sum(greatest({m}, 0))::DOUBLE AS {m}" for m in cols)


def _vec(cols=_M) -> str:
    return "[" + ", ".join(f"coalesce({m}, 0.0)" for m in cols) + "]"


DAILY_ACTIVITY_SEQUENCES_SQL = f"""
WITH lm AS (SELECT * FROM user_logs WHERE msno IN (SELECT msno FROM members)),
u AS (SELECT DISTINCT msno FROM lm),
d AS (SELECT msno, {_D.format('date')} AS day, {_floored()}
      FROM lm WHERE date BETWEEN 20160701 AND 20170131 GROUP BY ALL),
grid AS (SELECT msno, k, DATE '2016-07-01' + k::INT AS day FROM u, range(0, 215) r(k))
SELECT msno, list({_vec()} ORDER BY k) AS days
FROM grid LEFT JOIN d USING (msno, day) GROUP BY msno
"""


def _scaled(source: str, key_cols: str, cols: list[str], eps: float) -> str:
    v = ", ".join(f"ln({c} + {eps}) AS {c}" for c in cols)
    st = ", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}"
                   for c in cols)
    z = ", ".join(f"least(({c} - m_{c}) / s_{c}, 2) AS {c}" for c in cols)
    mm = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in cols)
    sc = ", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) "
                   f"END AS {c}" for c in cols)
    return f"""
v AS (SELECT {key_cols}, {v} FROM {source}),
st AS (SELECT {st} FROM v),
z AS (SELECT {key_cols}, {z} FROM v, st),
mm AS (SELECT {mm} FROM z),
sc AS (SELECT {key_cols}, {sc} FROM z, mm)"""


_WEEKLY_BASE = f"""
lm AS (SELECT * FROM user_logs WHERE msno IN (SELECT msno FROM members)),
w AS (SELECT msno, date_trunc('week', {_D.format('date')})::DATE AS wk, {_floored()}
      FROM lm GROUP BY ALL),
{_scaled('w', 'msno, wk', _M, 0.0001)}"""

WEEKLY_ACTIVITY_SEQUENCES_SQL = f"""
WITH {_WEEKLY_BASE},
u AS (SELECT DISTINCT msno FROM lm),
grid AS (SELECT msno, k, DATE '2016-06-27' + (7 * k)::INT AS wk FROM u, range(0, 31) r(k))
SELECT msno, list({_vec()} ORDER BY k) AS weeks
FROM grid LEFT JOIN sc USING (msno, wk) GROUP BY msno
"""

_PAY = ["payment_plan_days", "actual_amount_paid"]

MONTHLY_PAYMENT_SEQUENCES_SQL = f"""
WITH pm AS (SELECT *, date_trunc('month', {_D.format('transaction_date')})::DATE AS mon
            FROM payment_txns WHERE msno IN (SELECT msno FROM members)),
pk AS (SELECT row_number() OVER () AS rid, * FROM pm),
{_scaled('pk', 'rid', _PAY, 0.001)},
mo AS (SELECT pk.msno, pk.mon, max(is_auto_renew)::DOUBLE AS a, max(is_cancel)::DOUBLE AS c,
              avg(sc.payment_plan_days) AS d, avg(sc.actual_amount_paid) AS p
       FROM pk JOIN sc USING (rid) GROUP BY ALL),
u AS (SELECT DISTINCT msno FROM pm),
grid AS (SELECT msno, k, DATE '2016-01-01' + to_months(k::INT) AS mon FROM u, range(0, 13) r(k))
SELECT msno, list([coalesce(a, 0.0), coalesce(c, 0.0), coalesce(d, 0.0), coalesce(p, 0.0)]
                  ORDER BY k) AS months
FROM grid LEFT JOIN mo USING (msno, mon) GROUP BY msno
"""

PADDED_RECENT_ACTIVITY_SQL = """
WITH d AS (SELECT msno, date, sum(num_unq)::BIGINT AS s FROM user_logs GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY msno ORDER BY date DESC) AS rk FROM d),
l AS (SELECT msno, list(s ORDER BY date) FILTER (WHERE rk <= 30) AS vals FROM r GROUP BY msno)
SELECT msno, list_concat(list_transform(range(30 - len(coalesce(vals, []))), lambda x: 0::BIGINT),
                         coalesce(vals, [])) AS recent
FROM l
"""

_TREND_USERS = """users AS (SELECT msno, is_churn FROM churn_labels
                     WHERE msno IN (SELECT msno FROM members) AND msno IN (SELECT msno FROM user_logs)),
sizes AS (SELECT is_churn, count(*) AS users FROM users GROUP BY ALL)"""

ACTIVITY_TREND_BY_CLASS_SQL = f"""
WITH {_TREND_USERS},
s AS (SELECT is_churn, {_D.format('date')} AS day, sum(greatest(num_unq, 0)) AS s
      FROM user_logs JOIN users USING (msno) WHERE date BETWEEN 20160701 AND 20170131 GROUP BY ALL),
g AS (SELECT is_churn, users, DATE '2016-07-01' + k::INT AS day FROM sizes, range(0, 215) r(k)),
m AS (SELECT g.is_churn, g.day, coalesce(s.s, 0) / g.users AS mean_num_unq
      FROM g LEFT JOIN s USING (is_churn, day))
SELECT is_churn, day, mean_num_unq,
       mean_num_unq - avg(mean_num_unq) OVER (PARTITION BY is_churn) AS centred
FROM m
"""

WEEKLY_CLASS_PROFILE_SQL = f"""
WITH {_WEEKLY_BASE},
{_TREND_USERS},
s AS (SELECT is_churn, wk, sum(num_unq) AS s FROM sc JOIN users USING (msno)
      WHERE wk BETWEEN DATE '2016-06-27' AND DATE '2017-01-23' GROUP BY ALL),
g AS (SELECT is_churn, users, DATE '2016-06-27' + (7 * k)::INT AS wk FROM sizes, range(0, 31) r(k))
SELECT g.is_churn, g.wk AS week_start, coalesce(s.s, 0.0) / g.users AS mean_scaled_unq,
       g.users::BIGINT AS users
FROM g LEFT JOIN s USING (is_churn, wk)
"""

PLAY_COUNT_LONG_FORM_SQL = """
SELECT msno, date, '25' AS bucket, num_25 AS plays FROM user_logs
UNION ALL SELECT msno, date, '50', num_50 FROM user_logs
UNION ALL SELECT msno, date, '75', num_75 FROM user_logs
UNION ALL SELECT msno, date, '985', num_985 FROM user_logs
UNION ALL SELECT msno, date, '100', num_100 FROM user_logs
"""
