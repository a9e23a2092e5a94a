"""The expiry-cohort training table.

Users whose membership expires in the target month, who have a member row
and whose listening history began on or before the log cutoff, with their
calendar churn label, payment profile and listening sums and means.

The plan is one aggregate per fact table and two joins on ``msno``:

* payments: cohort membership, the calendar label, always-auto-renew, mean
  discount and the payment-method bit mask in a single aggregate;
* logs: first day, sums and row counts in a single aggregate, filtered to the
  activity cohort before the join;
* members: one row per user.

All three aggregates are hash partitioned by ``msno`` with partial
aggregation before the shuffle, so the joins need no further exchange and a
very active user only contributes one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions import aggregates as A
from churnlab.functions.dates import lit_date, month_bounds, ymd_to_date
from churnlab.functions.draws import uniform
from churnlab.operators.features import one_member_row, payment_profile_aggs
from churnlab.operators.labels import (
    LOG_CUTOFF, TARGET_END, TARGET_START, calendar_label_aggs, renewal_window,
)
from churnlab.schemas import COHORT_COUNT_MEASURES

DEFAULT_SEED = 42
SPLIT_SHARES = (0.6, 0.2)


def split_column(key: F.Column, seed: int, shares=SPLIT_SHARES) -> F.Column:
    """'train', 'val' or 'test' from a per-key uniform draw: below the first
    share train, below the sum of both val, otherwise test."""
    u = uniform(key, seed)
    return (F.when(u < shares[0], "train")
            .when(u < shares[0] + shares[1], "val")
            .otherwise("test"))


def log_input_aggs(cutoff: int | None = None) -> list[Column]:
    """Row count and sums of a user's listening rows, those before ``cutoff`` only."""
    def only(c: Column) -> Column:
        return c if cutoff is None else F.when(F.col("date") < cutoff, c)
    return [F.count(only(F.lit(1))).alias("n_logs"),
            *[F.sum(only(F.col(m))).cast("long").alias(f"sum_{m}") for m in COHORT_COUNT_MEASURES]]


def input_columns(tenure_day: int) -> list[Column]:
    """The model inputs in training order (payment methods as one array) from a member
    row joined to the payment profile and the listening sums."""
    return [F.col("city"), F.col("bd"),
            F.datediff(lit_date(tenure_day), ymd_to_date(F.col("registration_init_time"))).alias("registration_length"),
            F.col("feature_autorenew").cast("int").alias("feature_autorenew"), F.col("feature_discount_mean"),
            # Means truncated toward zero, as ints.
            *[(F.col(f"sum_{m}") / F.col("n_logs")).cast("int").alias(f"avg_{m}") for m in COHORT_COUNT_MEASURES],
            *[F.col(f"sum_{m}") for m in COHORT_COUNT_MEASURES],
            A.mask_to_flags(F.col("method_mask")).alias("payment_method_flags")]


def cohort_feature_rows(members: DataFrame, payments: DataFrame, logs: DataFrame,
                        target_start: int = TARGET_START, target_end: int = TARGET_END,
                        renewal_start: int | None = None, renewal_end: int | None = None,
                        log_cutoff: int = LOG_CUTOFF, feature_cutoff: int | None = None,
                        seed: int | None = DEFAULT_SEED) -> DataFrame:
    """The cohort table with a ``payment_method_flags`` array.

    ``feature_cutoff`` restricts the payment and log features to rows dated
    before it (payments by transaction date, logs by date) so the rows that
    decide the label cannot leak into the features; cohort, label and the
    log-history rule still use every row.  ``seed=None`` leaves out the
    ``split`` column.
    """
    renewal_start, renewal_end = renewal_window(target_start, renewal_start, renewal_end)
    label_aggs = calendar_label_aggs(target_start, target_end, renewal_start, renewal_end)
    pay_filter = None if feature_cutoff is None else F.col("transaction_date") < feature_cutoff
    profile = payment_profile_aggs(pay_filter)
    pay = (payments.groupBy("msno")
           .agg(*[v.alias(k) for k, v in {**label_aggs, **profile}.items()])
           .filter(F.col("in_cohort") & (F.col("feature_rows") > 0)))

    lg = (logs.groupBy("msno").agg(F.min("date").alias("first_date"), *log_input_aggs(feature_cutoff))
          .filter((F.col("first_date") <= log_cutoff) & (F.col("n_logs") > 0)))
    df = one_member_row(members).join(pay, "msno").join(lg, "msno")
    inputs = input_columns(target_start)
    cols = ["msno", *inputs[:5], F.when(F.col("renewed"), 0).otherwise(1).alias("is_churn"), *inputs[5:]]
    if seed is not None:
        cols.append(split_column(F.col("msno"), seed).alias("split"))
    return df.select(*cols)


def spread_method_flags(df: DataFrame) -> DataFrame:
    """Replace ``payment_method_flags`` by 45 columns ``payment_method_id_k``:
    the 62-column layout the training tables are written in."""
    flags = [F.col("payment_method_flags")[k - 1].alias(f"payment_method_id_{k}")
             for k in range(1, 46)]
    keep = [c for c in df.columns if c != "payment_method_flags"]
    return df.select(*keep, *flags)


def expiring_memberships(members: DataFrame, payments: DataFrame, logs: DataFrame,
                         month: int) -> DataFrame:
    """Users whose membership runs out in ``month`` (yyyyMM), as known before it began:
    their current expiry, what they paid last, and the model inputs as of that day.

    A user's current payment is the last before the month by payment day, expiry, amount
    and cancel flag; it must be uncancelled and expire in the month.  Users without a
    member row or an earlier listening row stay, with ``n_logs`` null.
    """
    start, end = month_bounds(month)
    current = F.max(F.struct("transaction_date", "membership_expire_date", "actual_amount_paid", "is_cancel"))
    pay = (payments.filter(F.col("transaction_date") < start).groupBy("msno")
           .agg(current.alias("current"), *[v.alias(k) for k, v in payment_profile_aggs().items()])
           .filter((F.col("current.is_cancel") == 0) & F.col("current.membership_expire_date").between(start, end)))
    known = (one_member_row(members)
             .join(logs.filter(F.col("date") < start).groupBy("msno").agg(*log_input_aggs()), "msno"))
    return pay.join(known, "msno", "left").select(
        "msno", F.col("current.membership_expire_date").alias("membership_expire_date"),
        F.col("current.actual_amount_paid").alias("last_paid"), "n_logs", *input_columns(start))


EXPIRY_COHORT_FEATURE_EXPORT_SQL = """
WITH mem AS (
  SELECT msno, first(city ORDER BY registration_init_time, city) AS city,
         first(bd ORDER BY registration_init_time, city, registered_via, bd) AS bd,
         min(registration_init_time) AS reg
  FROM members GROUP BY msno),
pay AS (
  SELECT msno, min(is_auto_renew)::INT AS feature_autorenew,
         avg(plan_list_price - actual_amount_paid) AS feature_discount_mean,
         CASE WHEN bool_or(is_cancel = 0 AND transaction_date BETWEEN 20170201 AND 20170331
                           AND membership_expire_date >= 20170301) THEN 0 ELSE 1 END AS is_churn,
         list_distinct(list(payment_method_id)) AS methods
  FROM payment_txns GROUP BY msno
  HAVING bool_or(membership_expire_date BETWEEN 20170201 AND 20170228)),
lg AS (
  SELECT msno, trunc(avg(num_25))::INT AS avg_num_25, trunc(avg(num_50))::INT AS avg_num_50,
         trunc(avg(num_75))::INT AS avg_num_75, trunc(avg(num_985))::INT AS avg_num_985,
         trunc(avg(num_unq))::INT AS avg_num_unq,
         sum(num_25)::BIGINT AS sum_num_25, sum(num_50)::BIGINT AS sum_num_50,
         sum(num_75)::BIGINT AS sum_num_75, sum(num_985)::BIGINT AS sum_num_985,
         sum(num_unq)::BIGINT AS sum_num_unq
  FROM user_logs GROUP BY msno HAVING min(date) <= 20160301)
SELECT mem.msno, mem.city, mem.bd,
       date_diff('day', strptime(CAST(mem.reg AS VARCHAR), '%Y%m%d')::DATE, DATE '2017-02-01')
         AS registration_length,
       pay.feature_autorenew, pay.feature_discount_mean, pay.is_churn,
       lg.avg_num_25, lg.avg_num_50, lg.avg_num_75, lg.avg_num_985, lg.avg_num_unq,
       lg.sum_num_25, lg.sum_num_50, lg.sum_num_75, lg.sum_num_985, lg.sum_num_unq,
       list_transform(range(1, 46), lambda k: CASE WHEN list_contains(pay.methods, k) THEN 1 ELSE 0 END)
         AS payment_method_flags,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'val' ELSE 'test' END AS split
FROM mem JOIN pay USING (msno) JOIN lg USING (msno),
     LATERAL (SELECT ('0x' || substr(md5('42:' || mem.msno), 1, 8))::UBIGINT / 4294967296.0 AS u)
"""

LEAK_FREE_FEATURE_EXPORT_SQL = """
WITH mem AS (
  SELECT msno, first(city ORDER BY registration_init_time, city) AS city,
         first(bd ORDER BY registration_init_time, city, registered_via, bd) AS bd,
         min(registration_init_time) AS reg
  FROM members GROUP BY msno),
pay AS (
  SELECT msno,
         min(is_auto_renew) FILTER (WHERE transaction_date < 20170201)::INT AS feature_autorenew,
         avg(plan_list_price - actual_amount_paid) FILTER (WHERE transaction_date < 20170201)
           AS feature_discount_mean,
         CASE WHEN bool_or(is_cancel = 0 AND transaction_date BETWEEN 20170201 AND 20170331
                           AND membership_expire_date >= 20170301) THEN 0 ELSE 1 END AS is_churn,
         list_distinct(list(payment_method_id) FILTER (WHERE transaction_date < 20170201)) AS methods
  FROM payment_txns GROUP BY msno
  HAVING bool_or(membership_expire_date BETWEEN 20170201 AND 20170228)
     AND count(*) FILTER (WHERE transaction_date < 20170201) > 0),
lg AS (
  SELECT msno,
         trunc(avg(num_25) FILTER (WHERE date < 20170201))::INT AS avg_num_25,
         trunc(avg(num_50) FILTER (WHERE date < 20170201))::INT AS avg_num_50,
         trunc(avg(num_75) FILTER (WHERE date < 20170201))::INT AS avg_num_75,
         trunc(avg(num_985) FILTER (WHERE date < 20170201))::INT AS avg_num_985,
         trunc(avg(num_unq) FILTER (WHERE date < 20170201))::INT AS avg_num_unq,
         sum(num_25) FILTER (WHERE date < 20170201)::BIGINT AS sum_num_25,
         sum(num_50) FILTER (WHERE date < 20170201)::BIGINT AS sum_num_50,
         sum(num_75) FILTER (WHERE date < 20170201)::BIGINT AS sum_num_75,
         sum(num_985) FILTER (WHERE date < 20170201)::BIGINT AS sum_num_985,
         sum(num_unq) FILTER (WHERE date < 20170201)::BIGINT AS sum_num_unq
  FROM user_logs GROUP BY msno
  HAVING min(date) <= 20160301 AND count(*) FILTER (WHERE date < 20170201) > 0)
SELECT mem.msno, mem.city, mem.bd,
       date_diff('day', strptime(CAST(mem.reg AS VARCHAR), '%Y%m%d')::DATE, DATE '2017-02-01')
         AS registration_length,
       pay.feature_autorenew, pay.feature_discount_mean, pay.is_churn,
       lg.avg_num_25, lg.avg_num_50, lg.avg_num_75, lg.avg_num_985, lg.avg_num_unq,
       lg.sum_num_25, lg.sum_num_50, lg.sum_num_75, lg.sum_num_985, lg.sum_num_unq,
       list_transform(range(1, 46), lambda k: CASE WHEN list_contains(pay.methods, k) THEN 1 ELSE 0 END)
         AS payment_method_flags
FROM mem JOIN pay USING (msno) JOIN lg USING (msno)
"""

RANDOM_SPLIT_ASSIGNMENT_SQL = f"""
SELECT msno, split FROM ({EXPIRY_COHORT_FEATURE_EXPORT_SQL})
"""
