"""Result SQL (DuckDB) for the feature tables, over the tables as views.

Each statement says in plain SQL what the matching operator in
:mod:`churnlab.operators.features` returns; the tests compare the two.
"""

_D = "strptime(CAST({} AS VARCHAR), '%Y%m%d')::DATE"


def _d(col: str) -> str:
    return _D.format(col)


_MEMBER_ORDER = ("ORDER BY registration_init_time NULLS LAST, city NULLS LAST, "
                 "registered_via NULLS LAST, bd NULLS LAST, gender NULLS LAST")

_ONE_MEMBER = f"""
  SELECT msno,
         first(city {_MEMBER_ORDER}) AS city,
         first(bd {_MEMBER_ORDER}) AS bd,
         first(gender {_MEMBER_ORDER}) AS gender,
         first(registered_via {_MEMBER_ORDER}) AS registered_via,
         min(registration_init_time) AS registration_init_time,
         count(*) AS rows
  FROM members GROUP BY msno
"""

VALIDATED_MEMBERS_SQL = f"""
WITH m AS ({_ONE_MEMBER})
SELECT msno, city, bd,
       CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'unknown' ELSE lower(trim(gender)) END
         AS gender,
       registered_via, try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d')::DATE
         AS registration_date,
       CASE WHEN bd > 0 AND bd < 100 THEN 1 ELSE 0 END AS age_valid, rows
FROM m
"""

MEMBER_FEATURE_TABLE_SQL = f"""
WITH m AS ({_ONE_MEMBER})
SELECT msno, city, bd,
       CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'Unknown' ELSE lower(trim(gender)) END
         AS gender,
       registered_via, {_d('registration_init_time')} AS registration_date,
       date_diff('day', {_d('registration_init_time')}, DATE '2017-01-31') AS register_days
FROM m
"""

_MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]


def _log_feature_cols() -> str:
    parts = []
    for m in _MEASURES:
        total = f"sum({m})" if m == "total_secs" else f"sum({m})::BIGINT"
        parts.append(f"{total} AS {m}_sum, avg({m}) AS {m}_mean, "
                     f"coalesce(stddev_samp({m}), 0) AS {m}_std")
    return ",\n       ".join(parts)


LOG_FEATURE_TABLE_SQL = f"""
SELECT msno, count(*) AS date_count, {_d('min(date)')} AS date_first,
       {_log_feature_cols()}
FROM user_logs GROUP BY msno
"""

LOGS_ONLY_TRAINING_TABLE_SQL = f"""
SELECT c.msno, c.is_churn, f.* EXCLUDE (msno, date_first)
FROM churn_labels c JOIN ({LOG_FEATURE_TABLE_SQL}) f ON c.msno = f.msno
WHERE c.msno IN (SELECT msno FROM members)
"""

_ORDER = ("transaction_date, membership_expire_date, payment_method_id, payment_plan_days, "
          "plan_list_price, actual_amount_paid, is_auto_renew, is_cancel")

TRANSACTION_ROW_FEATURES_SQL = f"""
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, transaction_date, membership_expire_date, is_cancel,
       plan_list_price - actual_amount_paid AS discount_amount,
       greatest(plan_list_price - actual_amount_paid, 0.0) AS discount_positive,
       CASE WHEN plan_list_price - actual_amount_paid > 0 THEN 1 ELSE 0 END AS is_discount,
       CASE WHEN actual_amount_paid = 0 THEN 1 ELSE 0 END AS free,
       CASE WHEN payment_plan_days <> 0 THEN actual_amount_paid / payment_plan_days
            WHEN actual_amount_paid > 0 THEN 0.0 END AS amtperday,
       date_diff('day', {_d('transaction_date')}, {_d('membership_expire_date')}) AS length,
       CASE WHEN dt >= 1 THEN dt END AS d_transaction,
       CASE WHEN de >= 1 THEN de END AS d_expire_date,
       CASE WHEN is_auto_renew = 0 AND membership_expire_date BETWEEN 20170201 AND 20170228
            THEN 1 ELSE 0 END AS potential_churn
FROM (
  SELECT *,
    date_diff('day', {_d('lag(transaction_date) OVER w')}, {_d('transaction_date')}) AS dt,
    date_diff('day', {_d('lag(membership_expire_date) OVER w')}, {_d('membership_expire_date')})
      AS de
  FROM payment_txns
  WINDOW w AS (PARTITION BY msno ORDER BY {_ORDER}))
"""


def _mode(col: str) -> str:
    return (f"(SELECT msno, arg_max({col}, (n, -{col})) AS v FROM "
            f"(SELECT msno, {col}, count(*) AS n FROM payment_txns GROUP BY ALL) GROUP BY msno)")


TRANSACTION_FEATURE_TABLE_SQL = f"""
WITH r AS ({TRANSACTION_ROW_FEATURES_SQL}),
first_row AS (
  SELECT msno, arg_min(length, (transaction_date, membership_expire_date)) AS first_length,
         min(transaction_date) AS first_td
  FROM r GROUP BY msno),
agg AS (
  SELECT msno,
    count(DISTINCT payment_method_id)::INT AS payment_method_id_nunique,
    count(DISTINCT payment_plan_days)::INT AS payment_plan_days_nunique,
    count(DISTINCT plan_list_price)::INT AS plan_list_price_nunique,
    avg(plan_list_price) AS plan_list_price_mean,
    stddev_samp(plan_list_price) AS plan_list_price_std,
    count(DISTINCT actual_amount_paid)::INT AS actual_amount_paid_nunique,
    avg(actual_amount_paid) AS actual_amount_paid_mean,
    stddev_samp(actual_amount_paid) AS actual_amount_paid_std,
    count(*) FILTER (WHERE is_auto_renew = 0) / count(is_auto_renew) AS is_auto_renew_pcet_of_zero,
    (count(DISTINCT is_auto_renew) - 1)::INT AS is_auto_renew_change_or_not,
    avg(is_cancel) AS is_cancel_mean,
    (count(DISTINCT is_cancel) - 1)::INT AS is_cancel_change_or_not,
    coalesce(count(*) FILTER (WHERE discount_amount > 0) / count(discount_amount), 0)
      AS discount_amount_find_positive_pct,
    coalesce(avg(discount_amount), 0) AS discount_amount_mean,
    coalesce(sum(discount_amount), 0) AS discount_amount_sum,
    CASE WHEN min(discount_positive) <> max(discount_positive) THEN 1 ELSE 0 END
      AS discount_positive_binary_has,
    CASE WHEN min(potential_churn) <> max(potential_churn) THEN 1 ELSE 0 END
      AS potential_churn_binary_has,
    coalesce(avg(free), 0) AS free_mean,
    CASE WHEN min(free) <> max(free) THEN 1 ELSE 0 END AS free_binary_has,
    coalesce(avg(length), 0) AS length_mean,
    coalesce(sum(length), 0)::BIGINT AS length_sum,
    coalesce(stddev_samp(length), 0) AS length_std,
    coalesce(avg(amtperday), 0) AS amtperday_mean,
    coalesce(stddev_samp(amtperday), 0) AS amtperday_std,
    coalesce(avg(d_transaction), 0) AS d_transaction_mean,
    coalesce(stddev_samp(d_transaction), 0) AS d_transaction_std,
    coalesce(avg(d_expire_date), 0) AS d_expire_date_mean,
    coalesce(stddev_samp(d_expire_date), 0) AS d_expire_date_std,
    coalesce(sum(d_expire_date), 0) AS sum_de
  FROM r GROUP BY msno)
SELECT agg.msno, payment_method_id_nunique, pm.v AS payment_method_id_most_common,
       payment_plan_days_nunique, pd.v AS payment_plan_days_most_common,
       plan_list_price_nunique, lp.v AS plan_list_price_most_common, plan_list_price_mean,
       plan_list_price_std, actual_amount_paid_nunique, ap.v AS actual_amount_paid_most_common,
       actual_amount_paid_mean, actual_amount_paid_std, is_auto_renew_pcet_of_zero,
       is_auto_renew_change_or_not, ar.v AS is_auto_renew_most_common, is_cancel_mean,
       is_cancel_change_or_not, discount_amount_find_positive_pct, discount_amount_mean,
       discount_amount_sum, discount_positive_binary_has, potential_churn_binary_has, free_mean,
       free_binary_has, length_mean, length_sum, length_std, amtperday_mean, amtperday_std,
       d_transaction_mean, d_transaction_std, d_expire_date_mean, d_expire_date_std,
       {_d('first_row.first_td')} AS transaction_date_first,
       (sum_de + first_row.first_length)::BIGINT AS membership_days
FROM agg JOIN first_row USING (msno)
  JOIN {_mode('payment_method_id')} pm USING (msno)
  JOIN {_mode('payment_plan_days')} pd USING (msno)
  JOIN {_mode('plan_list_price')} lp USING (msno)
  JOIN {_mode('actual_amount_paid')} ap USING (msno)
  JOIN {_mode('is_auto_renew')} ar USING (msno)
"""

PLAN_PRICE_REPAIR_SQL = """
SELECT msno, payment_method_id,
  CASE WHEN actual_amount_paid > plan_list_price THEN
    CASE actual_amount_paid - plan_list_price
      WHEN 35 THEN 7
      WHEN 100 THEN 30 WHEN 119 THEN 30 WHEN 129 THEN 30 WHEN 131 THEN 30 WHEN 134 THEN 30
      WHEN 149 THEN 30 WHEN 150 THEN 30
      WHEN 300 THEN 60 WHEN 400 THEN 80
      WHEN 447 THEN 90 WHEN 450 THEN 90 WHEN 480 THEN 90
      WHEN 536 THEN 180 WHEN 799 THEN 180 WHEN 894 THEN 180 WHEN 930 THEN 180
      WHEN 1788 THEN 365
      ELSE payment_plan_days END
  ELSE payment_plan_days END AS payment_plan_days,
  greatest(plan_list_price, actual_amount_paid) AS plan_list_price,
  actual_amount_paid, is_auto_renew, transaction_date, membership_expire_date, is_cancel,
  CASE WHEN actual_amount_paid > plan_list_price THEN 0.0
       ELSE plan_list_price - actual_amount_paid END AS discount_amount,
  CASE WHEN actual_amount_paid > plan_list_price THEN 1 ELSE 0 END AS repaired
FROM payment_txns
"""

PAYMENT_PROFILE_FLAGS_SQL = (
    "SELECT msno, min(is_auto_renew)::INT AS feature_autorenew,\n"
    "       avg(plan_list_price - actual_amount_paid) AS feature_discount_mean,\n       "
    + ",\n       ".join(f"max(CASE WHEN payment_method_id = {k} THEN 1 ELSE 0 END) "
                        f"AS payment_method_id_{k}" for k in range(1, 46))
    + ",\n       count(*) AS payment_rows\nFROM payment_txns GROUP BY msno\n")

MEMBERS_WITHOUT_LOGS_TABLE_SQL = f"""
WITH r AS ({TRANSACTION_ROW_FEATURES_SQL}),
pay AS (
  SELECT msno, (coalesce(sum(d_expire_date), 0)
                + arg_min(length, (transaction_date, membership_expire_date)))::BIGINT
           AS membership_days,
         count(*) AS payment_rows
  FROM r GROUP BY msno),
mem AS ({MEMBER_FEATURE_TABLE_SQL})
SELECT c.msno, c.is_churn, mem.city, mem.bd, mem.gender, mem.registered_via, mem.register_days,
       pay.membership_days, pay.payment_rows
FROM churn_labels c JOIN mem USING (msno) JOIN pay USING (msno)
WHERE c.msno NOT IN (SELECT msno FROM user_logs)
"""
