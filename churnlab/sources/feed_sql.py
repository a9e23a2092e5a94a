"""Result SQL (DuckDB) for the feed ingest queries."""

_NUM = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _parse(feed: str, cols: list[tuple[str, str]]) -> str:
    fields = []
    checks_num, checks_date = [], []
    for i, (name, kind) in enumerate(cols, start=1):
        f = f"regexp_replace(trim(f[{i}]), '^\"(.*)\"$', '\\1')"
        if kind == "date":
            fields.append(f"CASE WHEN regexp_full_match({f}, '[0-9]{{8}}') AND "
                          f"try_strptime({f}, '%Y%m%d') IS NOT NULL THEN TRY_CAST({f} AS INTEGER) END "
                          f"AS {name}")
            checks_date.append(f"{name} IS NOT NULL")
        elif kind in ("int", "double"):
            num = f"CASE WHEN regexp_full_match({f}, '{_NUM}') THEN TRY_CAST({f} AS DOUBLE) END"
            if kind == "int":
                num = f"TRY_CAST(trunc({num}) AS INTEGER)"
            fields.append(f"{num} AS {name}")
            checks_num.append(f"{name} IS NOT NULL")
        else:
            fields.append(f"{f} AS {name}")
    return f"""
first AS (SELECT file_name, line_no, arg_min(line, landed_at) AS line, arg_min(feed, landed_at) AS feed
          FROM feed_lines WHERE feed = '{feed}' AND line_no > 1 GROUP BY ALL),
s AS (SELECT *, regexp_replace(line, '\\r$', '') AS l FROM first),
p AS (SELECT *, string_split(l, ',') AS f FROM s),
t AS (SELECT feed, file_name, line_no, l, len(f) AS nf, {', '.join(fields)} FROM p),
r AS (SELECT *, CASE WHEN trim(l) = '' THEN 'blank' WHEN nf <> {len(cols)} THEN 'fields'
                     WHEN NOT ({' AND '.join(checks_num)}) THEN 'number'
                     WHEN NOT ({' AND '.join(checks_date)}) THEN 'date' END AS reason FROM t)"""


_TX = [("msno", "string"), ("payment_method_id", "int"), ("payment_plan_days", "int"),
       ("plan_list_price", "double"), ("actual_amount_paid", "double"), ("is_auto_renew", "int"),
       ("transaction_date", "date"), ("membership_expire_date", "date"), ("is_cancel", "int")]
_LOG = [("msno", "string"), ("date", "date"), ("num_25", "int"), ("num_50", "int"),
        ("num_75", "int"), ("num_985", "int"), ("num_100", "int"), ("num_unq", "int"),
        ("total_secs", "double")]

FEED_TRANSACTION_INGEST_SQL = f"""
WITH {_parse('transactions', _TX)}
SELECT {', '.join(c for c, _ in _TX)}, file_name, line_no FROM r WHERE reason IS NULL
"""

FEED_LOG_INGEST_SQL = f"""
WITH {_parse('user_logs', _LOG)}
SELECT {', '.join(c for c, _ in _LOG)}, file_name, line_no FROM r WHERE reason IS NULL
"""

FEED_QUARANTINE_REPORT_SQL = f"""
WITH {_parse('transactions', _TX)}
SELECT feed, file_name, line_no, l AS line, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (WITH {_parse('user_logs', _LOG)}
  SELECT feed, file_name, line_no, l AS line, reason FROM r WHERE reason IS NOT NULL)
"""

RELEASE_TRANSACTION_MERGE_SQL = f"""
WITH {_parse('transactions', _TX)},
new AS (SELECT DISTINCT {', '.join(c for c, _ in _TX)} FROM r WHERE reason IS NULL
        EXCEPT SELECT * FROM payment_txns)
SELECT * FROM payment_txns UNION ALL SELECT * FROM new
"""

RELEASE_LOG_MERGE_SQL = f"""
WITH {_parse('user_logs', _LOG)},
new AS (SELECT DISTINCT {', '.join(c for c, _ in _LOG)} FROM r WHERE reason IS NULL
        EXCEPT SELECT * FROM user_logs)
SELECT * FROM user_logs UNION ALL SELECT * FROM new
"""

INCREMENTAL_LOG_FEATURES_SQL = f"""
WITH {_parse('user_logs', _LOG)},
f AS (SELECT {', '.join(c for c, _ in _LOG)} FROM r WHERE reason IS NULL),
fresh AS (SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM user_logs u WHERE {' AND '.join(f'u.{c} = f.{c}' for c, _ in _LOG)})),
a AS (SELECT * FROM user_logs UNION ALL SELECT * FROM fresh)
SELECT msno, count(*) AS user_log_entries,
       {', '.join(f'trunc(avg({m}))::INT AS avg_{m}' for m in ['num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq'])},
       {', '.join(f'sum({m})::BIGINT AS sum_{m}' for m in ['num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq'])}
FROM a GROUP BY msno
"""

REQUEST_OUTCOMES_SQL = f"""
WITH pay AS ({FEED_TRANSACTION_INGEST_SQL}),
req AS (SELECT request_id, arg_min(msno, received_at) AS msno, arg_min(sent_at, received_at) AS sent_at
        FROM score_requests GROUP BY request_id),
win AS (SELECT *, CAST(strftime(sent_at, '%Y%m%d') AS INTEGER) AS opens,
               CAST(strftime(sent_at + INTERVAL 29 DAY, '%Y%m%d') AS INTEGER) AS closes FROM req),
out AS (SELECT request_id, win.msno, sent_at, closes, min(transaction_date) AS renewed_on
        FROM win LEFT JOIN pay ON pay.msno = win.msno AND is_cancel = 0 AND transaction_date BETWEEN opens AND closes
        GROUP BY ALL)
SELECT request_id, msno, sent_at, renewed_on,
       CASE WHEN renewed_on IS NOT NULL THEN 1
            WHEN (SELECT max(transaction_date) FROM pay) >= closes THEN 0 END AS renewed
FROM out
"""
