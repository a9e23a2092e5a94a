"""Churn labels and cohorts.

Two churn definitions are built because they answer different questions and
disagree on real histories:

* the *calendar* label asks whether a user with an expiry in the target month
  paid, uncancelled, during the target or the next month for membership that
  reaches into the next month;
* the *grace-period* label anchors on the user's last uncancelled payment that
  expires in the target month and asks whether a renewal followed within the
  grace period of that expiry.

Both are single aggregations by user (plus one join for the grace label), so
they shuffle the payment table once by ``msno`` and use map-side partial
aggregation, which keeps a very active user from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.dates import month_bounds, next_month, ymd_to_date

TARGET_START, TARGET_END = 20170201, 20170228
RENEWAL_START, RENEWAL_END = 20170301, 20170331
LOG_CUTOFF = 20160301
GRACE_DAYS = 30


def renewal_window(target_start: int, renewal_start: int | None, renewal_end: int | None):
    """Default renewal month: the month after the target month."""
    if renewal_start is None or renewal_end is None:
        rs, re_ = next_month(target_start)
        renewal_start = renewal_start or rs
        renewal_end = renewal_end or re_
    return renewal_start, renewal_end


def calendar_label_aggs(target_start: int, target_end: int,
                        renewal_start: int, renewal_end: int) -> dict:
    """Aggregate expressions over a user's payments that decide the calendar
    label; used on their own and folded into the cohort export's aggregate."""
    td, exp = F.col("transaction_date"), F.col("membership_expire_date")
    renews = ((F.col("is_cancel") == 0) & td.between(target_start, renewal_end)
              & (exp >= renewal_start))
    return {
        "in_cohort": F.bool_or(exp.between(target_start, target_end)),
        "renewed": F.bool_or(renews),
    }


def calendar_churn_labels(payments: DataFrame, target_start: int = TARGET_START,
                          target_end: int = TARGET_END, renewal_start: int | None = None,
                          renewal_end: int | None = None) -> DataFrame:
    """Calendar churn label for every user with an expiry in the target month.

    A cancelled row with an expiry in the month still puts its user in the
    cohort.  ``is_churn`` is 0 when an uncancelled payment made between the
    start of the target month and the end of the renewal month carries the
    membership into the renewal month.
    """
    renewal_start, renewal_end = renewal_window(target_start, renewal_start, renewal_end)
    aggs = calendar_label_aggs(target_start, target_end, renewal_start, renewal_end)
    return (payments.groupBy("msno")
            .agg(*[v.alias(k) for k, v in aggs.items()])
            .filter("in_cohort")
            .select("msno", F.when(F.col("renewed"), 0).otherwise(1).alias("is_churn")))


def grace_period_labels(payments: DataFrame, target_month: int = 201702,
                        grace_days: int = GRACE_DAYS) -> DataFrame:
    """Grace-period churn label.

    The anchor is a user's last uncancelled payment, ordered by transaction
    date then expiry, that expires in the target month and was paid in an
    earlier month.  The user is retained when another uncancelled payment made
    on or after the anchor's day extends the expiry and was made less than
    ``grace_days`` calendar days after the anchor's expiry (early renewals
    count).  A later cancellation does not undo a renewal.
    """
    t_start, t_end = month_bounds(target_month)
    live = payments.filter(F.col("is_cancel") == 0).select(
        "msno", "transaction_date", "membership_expire_date")
    anchors = (live
               .filter(F.col("membership_expire_date").between(t_start, t_end)
                       & (F.col("transaction_date") < t_start))
               .groupBy("msno")
               .agg(F.max(F.struct("transaction_date", "membership_expire_date")).alias("a")))
    anchors = anchors.select("msno", F.col("a.transaction_date").alias("a_td"),
                             F.col("a.membership_expire_date").alias("a_exp"))
    gap = F.datediff(ymd_to_date(F.col("transaction_date")), ymd_to_date(F.col("a_exp")))
    renews = ((F.col("transaction_date") >= F.col("a_td"))
              & (F.col("membership_expire_date") > F.col("a_exp"))
              & (gap < grace_days))
    return (anchors.join(live, "msno", "left")
            .groupBy("msno")
            .agg(F.bool_or(F.coalesce(renews, F.lit(False))).alias("renewed"))
            .select("msno", F.when(F.col("renewed"), 0).otherwise(1).alias("is_churn")))


def expiry_cohort_history(payments: DataFrame, target_start: int = TARGET_START,
                          target_end: int = TARGET_END) -> DataFrame:
    """Every payment row, repeats kept, of users with an expiry in the month."""
    cohort = (payments.filter(F.col("membership_expire_date").between(target_start, target_end))
              .select("msno"))
    return payments.join(cohort, "msno", "left_semi")


ACTIVITY_MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"]


def activity_history_cohort(logs: DataFrame, cutoff: int = LOG_CUTOFF) -> DataFrame:
    """Users whose first listening day is on or before ``cutoff``, with a
    compact summary over all their rows (later rows and repeats included)."""
    aggs = [F.count(F.lit(1)).alias("user_log_entries"), F.min("date").alias("first_date")]
    aggs += [F.sum(m).cast("long").alias(f"sum_{m}") for m in ACTIVITY_MEASURES]
    aggs += [F.avg(m).alias(f"avg_{m}") for m in ACTIVITY_MEASURES]
    return (logs.groupBy("msno").agg(*aggs)
            .filter(F.col("first_date") <= cutoff))


def label_definition_agreement(payments: DataFrame, provider_labels: DataFrame) -> DataFrame:
    """How the calendar, grace-period and provider labels line up: users per
    existing combination of the three (null where a user lacks one)."""
    cal = calendar_churn_labels(payments).withColumnRenamed("is_churn", "calendar")
    grace = grace_period_labels(payments).withColumnRenamed("is_churn", "grace")
    prov = provider_labels.select("msno", F.col("is_churn").alias("provider"))
    joined = cal.join(grace, "msno", "full_outer").join(prov, "msno", "full_outer")
    return (joined.groupBy("calendar", "grace", "provider")
            .agg(F.count(F.lit(1)).alias("users")))


def established_member_extract(labels: DataFrame, members: DataFrame, logs: DataFrame,
                               registered_before: int = 20160101,
                               log_from: int = 20170101, log_to: int = 20170131) -> DataFrame:
    """Listening rows in a window for labelled users registered before a date.

    Returns the log rows (repeats kept) with the user's label attached.
    """
    established = (labels.join(members.filter(F.col("registration_init_time") < registered_before)
                               .select("msno"), "msno", "left_semi"))
    window_logs = logs.filter(F.col("date").between(log_from, log_to))
    return window_logs.join(established, "msno", "inner").select(
        "msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100",
        "num_unq", "total_secs", "is_churn")


# Result SQL (DuckDB) for the label queries, over the tables as views.
CALENDAR_CHURN_LABELS_SQL = """
SELECT msno,
       CASE WHEN bool_or(is_cancel = 0 AND transaction_date BETWEEN 20170201 AND 20170331
                         AND membership_expire_date >= 20170301) THEN 0 ELSE 1 END AS is_churn
FROM payment_txns
GROUP BY msno
HAVING bool_or(membership_expire_date BETWEEN 20170201 AND 20170228)
"""

GRACE_PERIOD_LABELS_SQL = """
WITH live AS (SELECT * FROM payment_txns WHERE is_cancel = 0),
anchor AS (
  SELECT msno, arg_max(transaction_date, (transaction_date, membership_expire_date)) AS a_td,
         arg_max(membership_expire_date, (transaction_date, membership_expire_date)) AS a_exp
  FROM live
  WHERE membership_expire_date BETWEEN 20170201 AND 20170228 AND transaction_date < 20170201
  GROUP BY msno)
SELECT a.msno,
       CASE WHEN bool_or(COALESCE(l.transaction_date >= a.a_td
            AND l.membership_expire_date > a.a_exp
            AND date_diff('day', strptime(CAST(a.a_exp AS VARCHAR), '%Y%m%d')::DATE,
                          strptime(CAST(l.transaction_date AS VARCHAR), '%Y%m%d')::DATE) < 30, FALSE))
            THEN 0 ELSE 1 END AS is_churn
FROM anchor a LEFT JOIN live l ON a.msno = l.msno
GROUP BY a.msno
"""

EXPIRY_COHORT_HISTORY_SQL = """
SELECT * FROM payment_txns
WHERE msno IN (SELECT msno FROM payment_txns
               WHERE membership_expire_date BETWEEN 20170201 AND 20170228)
"""

ACTIVITY_HISTORY_COHORT_SQL = """
SELECT msno, count(*) AS user_log_entries, min(date) AS first_date,
       sum(num_25)::BIGINT AS sum_num_25, sum(num_50)::BIGINT AS sum_num_50,
       sum(num_75)::BIGINT AS sum_num_75, sum(num_985)::BIGINT AS sum_num_985,
       sum(num_100)::BIGINT AS sum_num_100, sum(num_unq)::BIGINT AS sum_num_unq,
       avg(num_25) AS avg_num_25, avg(num_50) AS avg_num_50, avg(num_75) AS avg_num_75,
       avg(num_985) AS avg_num_985, avg(num_100) AS avg_num_100, avg(num_unq) AS avg_num_unq
FROM user_logs GROUP BY msno HAVING min(date) <= 20160301
"""

LABEL_DEFINITION_AGREEMENT_SQL = f"""
WITH cal AS ({CALENDAR_CHURN_LABELS_SQL}), grace AS ({GRACE_PERIOD_LABELS_SQL}),
keys AS (SELECT msno FROM cal UNION SELECT msno FROM grace UNION SELECT msno FROM churn_labels)
SELECT cal.is_churn AS calendar, grace.is_churn AS grace, p.is_churn AS provider,
       count(*) AS users
FROM keys LEFT JOIN cal USING (msno) LEFT JOIN grace USING (msno)
     LEFT JOIN churn_labels p USING (msno)
GROUP BY ALL
"""

ESTABLISHED_MEMBER_EXTRACT_SQL = """
SELECT l.msno, l.date, l.num_25, l.num_50, l.num_75, l.num_985, l.num_100, l.num_unq,
       l.total_secs, c.is_churn
FROM user_logs l JOIN churn_labels c ON l.msno = c.msno
WHERE l.date BETWEEN 20170101 AND 20170131
  AND c.msno IN (SELECT msno FROM members WHERE registration_init_time < 20160101)
"""


GRACE_CHOICES = (7, 14, 30, 60, 90)


def grace_period_sensitivity(payments: DataFrame, target_month: int = 201702,
                             grace_choices=GRACE_CHOICES) -> DataFrame:
    """Churn rate of the grace-period label for several grace lengths.

    Each user's smallest renewal gap after the anchor expiry is found once;
    a user churns under grace G when there is no renewal or the smallest gap
    is G days or more.  One row per G: users, churned and churn_pct.
    """
    t_start, t_end = month_bounds(target_month)
    live = payments.filter(F.col("is_cancel") == 0).select(
        "msno", "transaction_date", "membership_expire_date")
    anchors = (live
               .filter(F.col("membership_expire_date").between(t_start, t_end)
                       & (F.col("transaction_date") < t_start))
               .groupBy("msno")
               .agg(F.max(F.struct("transaction_date", "membership_expire_date")).alias("a"))
               .select("msno", F.col("a.transaction_date").alias("a_td"),
                       F.col("a.membership_expire_date").alias("a_exp")))
    gap = F.datediff(ymd_to_date(F.col("transaction_date")), ymd_to_date(F.col("a_exp")))
    renews = ((F.col("transaction_date") >= F.col("a_td"))
              & (F.col("membership_expire_date") > F.col("a_exp")))
    per_user = (anchors.join(live, "msno", "left").groupBy("msno")
                .agg(F.min(F.when(renews, gap)).alias("min_gap")))
    g = F.explode(F.array(*[F.lit(x) for x in grace_choices])).alias("grace_days")
    churned = F.col("min_gap").isNull() | (F.col("min_gap") >= F.col("grace_days"))
    return (per_user.select("msno", "min_gap", g)
            .groupBy("grace_days")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(churned).alias("churned"))
            .withColumn("churn_pct", 100.0 * F.col("churned") / F.col("users")))


def monthly_churn_rate(payments: DataFrame, first_month: int = 201501,
                       last_month: int = 201702) -> DataFrame:
    """Calendar churn rate of every monthly expiry cohort.

    The target month T runs from ``first_month`` to ``last_month``; the
    renewal month is the month after T.  A payment joins the cohort of its
    expiry month, and an uncancelled payment can renew only the cohorts of
    its own month and the month before, so each row is exploded into at most
    three (user, month) keys before one aggregate per key.
    """
    def month(c):
        return F.floor(F.col(c) / 100).cast("int")

    def prev_month(m):
        return F.when(m % 100 == 1, m - 89).otherwise(m - 1)

    def month_start(m):
        return m * 100 + 1
    exp_m, td_m = month("membership_expire_date"), month("transaction_date")
    live = F.col("is_cancel") == 0
    cohort = F.struct(exp_m.alias("t"), F.lit(True).alias("in_cohort"), F.lit(False).alias("renews"))

    def renewal_for(t):
        # Paid in T or T+1 and carrying the membership into T+1.
        nxt = F.when(t % 100 == 12, t + 89).otherwise(t + 1)
        ok = live & (F.col("membership_expire_date") >= month_start(nxt))
        return F.struct(t.alias("t"), F.lit(False).alias("in_cohort"), ok.alias("renews"))
    keyed = payments.select("msno", F.explode(F.array(
        cohort, renewal_for(td_m), renewal_for(prev_month(td_m)))).alias("k")).select("msno", "k.*")
    per_user = (keyed.filter(F.col("t").between(first_month, last_month))
                .groupBy("msno", "t")
                .agg(F.bool_or("in_cohort").alias("in_cohort"), F.bool_or("renews").alias("renewed"))
                .filter("in_cohort"))
    return (per_user.groupBy(F.col("t").alias("target_month"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(~F.col("renewed")).alias("churned"))
            .withColumn("churn_pct", 100.0 * F.col("churned") / F.col("users")))


GRACE_PERIOD_SENSITIVITY_SQL = """
WITH live AS (SELECT * FROM payment_txns WHERE is_cancel = 0),
anchor AS (
  SELECT msno, arg_max(transaction_date, (transaction_date, membership_expire_date)) AS a_td,
         arg_max(membership_expire_date, (transaction_date, membership_expire_date)) AS a_exp
  FROM live
  WHERE membership_expire_date BETWEEN 20170201 AND 20170228 AND transaction_date < 20170201
  GROUP BY msno),
u AS (
  SELECT a.msno, min(CASE WHEN l.transaction_date >= a.a_td AND l.membership_expire_date > a.a_exp
         THEN date_diff('day', strptime(CAST(a.a_exp AS VARCHAR), '%Y%m%d')::DATE,
                        strptime(CAST(l.transaction_date AS VARCHAR), '%Y%m%d')::DATE) END) AS min_gap
  FROM anchor a LEFT JOIN live l ON a.msno = l.msno GROUP BY a.msno)
SELECT g AS grace_days, count(*) AS users,
       count(*) FILTER (WHERE min_gap IS NULL OR min_gap >= g) AS churned,
       100.0 * count(*) FILTER (WHERE min_gap IS NULL OR min_gap >= g) / count(*) AS churn_pct
FROM u, (VALUES (7), (14), (30), (60), (90)) v(g)
GROUP BY g
"""

MONTHLY_CHURN_RATE_SQL = """
WITH months AS (
  SELECT DISTINCT (membership_expire_date // 100) AS t FROM payment_txns
  WHERE membership_expire_date // 100 BETWEEN 201501 AND 201702),
bounds AS (
  SELECT t, t * 100 + 1 AS t_start,
         (CASE WHEN t % 100 = 12 THEN t + 89 ELSE t + 1 END) * 100 + 1 AS r_start,
         (CASE WHEN t % 100 = 12 THEN t + 89 ELSE t + 1 END) * 100 + 31 AS r_end
  FROM months),
cohort AS (SELECT DISTINCT p.msno, b.t, b.t_start, b.r_start, b.r_end
           FROM payment_txns p JOIN bounds b ON p.membership_expire_date // 100 = b.t),
lab AS (
  SELECT c.t, c.msno,
         bool_or(p.is_cancel = 0 AND p.transaction_date BETWEEN c.t_start AND c.r_end
                 AND p.membership_expire_date >= c.r_start) AS renewed
  FROM cohort c JOIN payment_txns p ON p.msno = c.msno GROUP BY c.t, c.msno)
SELECT t AS target_month, count(*) AS users, count(*) FILTER (WHERE NOT renewed) AS churned,
       100.0 * count(*) FILTER (WHERE NOT renewed) / count(*) AS churn_pct
FROM lab GROUP BY t
"""
