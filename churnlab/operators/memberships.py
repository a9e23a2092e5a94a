"""Membership over time: unbroken spells, how long they last, and a training panel
that labels every user in every month.

A user's payments are first summed up by day (or by day and expiry).  The calendar
bounds what is left, so windows and arrays over a user's rows stay small even for an
account that holds a large share of all payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.dates import lit_date, ymd_to_date
from churnlab.operators.features import one_member_row
from churnlab.operators.labels import GRACE_DAYS
from churnlab.schemas import COHORT_COUNT_MEASURES

AS_OF = 20170331

#: The months that the panel labels: January 2016 to February 2017.
PANEL_MONTHS = tuple(range(201601, 201613)) + (201701, 201702)


def membership_spells(payments: DataFrame, as_of: int = AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Each user's unbroken membership spells, numbered from 1 in time order.

    Distinct uncancelled payments up to ``as_of`` count that don't expire before they
    are made; rows with impossible dates are left out.  A payment less than
    ``grace_days`` after the latest expiry so far continues the spell.  ``ended`` is 1
    if the last expiry lies that many days before ``as_of``.
    """
    paid_on, expires = ymd_to_date(F.col("transaction_date")), ymd_to_date(F.col("membership_expire_date"))
    days = (payments.filter((F.col("is_cancel") == 0) & (F.col("transaction_date") <= as_of)).distinct()
            .select("msno", paid_on.alias("paid_on"), expires.alias("expires"), "actual_amount_paid")
            .filter(F.col("expires") >= F.col("paid_on"))
            .groupBy("msno", "paid_on")
            .agg(F.max("expires").alias("expires"), F.count(F.lit(1)).alias("payments"),
                 F.sum("actual_amount_paid").alias("paid")))
    by_day = Window.partitionBy("msno").orderBy("paid_on")
    # Earlier spells expire long before a new one starts, so the latest expiry of all
    # earlier days is that of the spell.
    reached = F.max("expires").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.datediff("paid_on", reached) >= grace_days, F.lit(True)).cast("int")
    spells = days.withColumn("starts", starts).withColumn(
        "spell", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (spells.groupBy("msno", "spell")
            .agg(F.min("paid_on").alias("start_date"), F.max("expires").alias("end_date"),
                 F.sum("payments").alias("payments"), F.sum("paid").alias("total_paid"))
            .select("msno", "spell", "start_date", "end_date",
                    F.datediff("end_date", "start_date").alias("days"), "payments", "total_paid",
                    (F.datediff(lit_date(as_of), "end_date") >= grace_days).cast("int").alias("ended")))


def survival_curve(durations: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate from ``segment``, ``day`` (how long a spell lasted) and
    ``ended`` (0 if it still runs): for each day on which spells of a segment ended, how
    many had lasted that long, how many ended, and the share that outlives the day.

    Only counts per segment and day reach the windows; days are bounded by the calendar.
    """
    counts = durations.groupBy("segment", "day").agg(
        F.count(F.lit(1)).alias("spells"), F.sum("ended").cast("long").alias("ended"))
    at_risk = F.sum("spells").over(Window.partitionBy("segment").orderBy(F.desc("day")))
    ending = counts.withColumn("at_risk", at_risk).filter("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("segment").orderBy("day"))
    return ending.select("segment", "day", "at_risk", "ended", survival.alias("survival"))


def membership_survival_curve(payments: DataFrame, members: DataFrame, as_of: int = AS_OF) -> DataFrame:
    """:func:`survival_curve` of all membership spells, and of each registration channel
    ('unknown' without a member row).  A spell that hasn't ended has lasted until its
    expiry or ``as_of``, whichever comes first."""
    spells = membership_spells(payments, as_of).join(one_member_row(members).select("msno", "registered_via"), "msno", "left")
    until = F.when(F.col("ended") == 1, F.col("end_date")).otherwise(F.least("end_date", lit_date(as_of)))
    channel = F.coalesce(F.col("registered_via").cast("string"), F.lit("unknown"))
    return survival_curve(spells.select(F.explode(F.array(F.lit("all"), channel)).alias("segment"),
                                        F.datediff(until, "start_date").alias("day"), "ended"))


def _month_before(day: Column) -> Column:
    """The month (yyyyMM) of the day before a ``yyyyMMdd`` day counted as a number: it is
    less than month M exactly if the day is before M's first day."""
    return F.floor((day - 1) / 100).cast("int")


def _payment_histories(payments: DataFrame) -> DataFrame:
    """One row per user with an array of their payments, summed up for each pair of
    payment day and expiry."""
    return (payments.groupBy("msno", F.col("transaction_date").alias("paid"), F.col("membership_expire_date").alias("expires"),
                             (F.col("is_cancel") == 0).alias("live"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("is_auto_renew").alias("autorenew"),
                 F.sum(F.col("plan_list_price") - F.col("actual_amount_paid")).alias("discount"))
            .withColumns({"month": _month_before(F.col("paid")), "paid_on": ymd_to_date(F.col("paid"))})
            .groupBy("msno").agg(F.collect_list(F.struct(
                "paid", "expires", "live", "rows", "autorenew", "discount", "month", "paid_on")).alias("payments")))


def _labelled(histories: DataFrame, months: tuple[int, ...], grace_days: int = GRACE_DAYS) -> DataFrame:
    """``histories`` once for each target month that labels the user."""
    rows = histories.withColumn("target_month", F.explode(F.array(*map(F.lit, months))))
    anchors = F.filter("payments", lambda p: p["live"] & (F.floor(p["expires"] / 100) == F.col("target_month"))
                       & (p["month"] < F.col("target_month")))
    rows = rows.withColumn("anchor", F.array_max(F.transform(anchors, lambda p: F.struct(
        p["paid"].alias("paid"), p["expires"].alias("expires"))))).filter("anchor is not null")
    last = F.date_add(ymd_to_date(F.col("anchor.expires")), grace_days)
    renewed = F.exists("payments", lambda p: p["live"] & (p["paid"] >= F.col("anchor.paid")) & (p["expires"] > F.col("anchor.expires"))
                       & (p["paid_on"] < last))
    return rows.withColumns({"is_churn": F.when(renewed, 0).otherwise(1), "expire_date": F.col("anchor.expires")})


def grace_period_panel(payments: DataFrame, months: tuple[int, ...] = PANEL_MONTHS,
                       grace_days: int = GRACE_DAYS) -> DataFrame:
    """The grace-period churn label of every user for every target month in one pass:
    ``target_month``, ``msno``, ``is_churn`` and the anchor's ``expire_date``.

    A month's anchor and renewals are those of
    :func:`churnlab.operators.labels.grace_period_labels`.  Each user's payments are
    gathered once, and all months are decided on them.
    """
    return _labelled(_payment_histories(payments), months, grace_days).select("target_month", "msno", "is_churn", "expire_date")


def _known_before(entries: str, name: str) -> Column:
    """The sum of a value over the entries from before the target month."""
    earlier = F.filter(entries, lambda m: m["month"] < F.col("target_month"))
    zero = F.lit(0.0 if name == "discount" else 0).cast("double" if name == "discount" else "long")
    return F.aggregate(earlier, zero, lambda found, m: found + m[name])


def rolling_churn_panel(payments: DataFrame, logs: DataFrame, members: DataFrame,
                        months: tuple[int, ...] = PANEL_MONTHS) -> DataFrame:
    """Training rows that span many months: each labelled user and target month with
    features known before the month began.

    Both tables are read and summed up per user once, whatever the number of target
    months, and each target month adds up what lies before it.  The member row with the
    earliest registration counts, then the one with the smallest city and age.
    """
    labels = _labelled(_payment_histories(payments), months)
    heard = (logs.filter(_month_before(F.col("date")) < max(months))
             .groupBy("msno", _month_before(F.col("date")).alias("month"))
             .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(m).cast("long").alias(m) for m in COHORT_COUNT_MEASURES])
             .groupBy("msno").agg(F.collect_list(F.struct("month", "rows", *COHORT_COUNT_MEASURES)).alias("heard")))
    member = members.groupBy("msno").agg(F.min(F.struct("registration_init_time", "city", "bd")).alias("member"))
    month_start = F.to_date(F.col("target_month").cast("string"), "yyyyMM")
    rows = labels.join(heard, "msno", "left").join(member, "msno", "left").select(
        "target_month", "msno", "is_churn", "expire_date", "member.city", "member.bd",
        F.datediff(month_start, ymd_to_date(F.col("member.registration_init_time"))).alias("registration_length"),
        _known_before("payments", "rows").alias("payment_rows"),
        F.array_min(F.transform(F.filter("payments", lambda m: m["month"] < F.col("target_month")), lambda m: m["autorenew"])).alias("feature_autorenew"),
        _known_before("payments", "discount").alias("discount"),
        F.coalesce(_known_before("heard", "rows"), F.lit(0)).alias("log_rows"),
        *[_known_before("heard", m).alias(f"sum_{m}") for m in COHORT_COUNT_MEASURES])
    listened = F.col("log_rows") > 0
    return rows.select(
        "target_month", "msno", "is_churn", "expire_date", "city", "bd", "registration_length", "payment_rows", "feature_autorenew",
        (F.col("discount") / F.col("payment_rows")).alias("feature_discount_mean"), "log_rows",
        *[F.when(listened, (F.col(f"sum_{m}") / F.col("log_rows")).cast("int")).alias(f"avg_{m}") for m in COHORT_COUNT_MEASURES],
        *[F.when(listened, F.col(f"sum_{m}")).alias(f"sum_{m}") for m in COHORT_COUNT_MEASURES])


def _month_number(day: Column) -> Column:
    """Months since year 0 of a ``yyyyMMdd`` day."""
    return (F.floor(day / 10000) * 12 + F.floor(day / 100) % 100 - 1).cast("int")


def monthly_recurring_revenue(payments: DataFrame, first_month: int = 201501, last_month: int = 201703) -> DataFrame:
    """Members and recurring revenue at the end of each month, and how both changed.

    A user's current payment is the last one made by then; if it is uncancelled and
    expires after the month, they are a member at its price for 30 days (0 for a plan of
    no days).  New members never were one before, returning ones not in the month before.

    Only the last payment of each user and month counts, and it is carried on until the
    next one or its expiry, so a user has one row a month at most.
    """
    months = range(first_month // 100 * 12 + first_month % 100 - 1, last_month // 100 * 12 + last_month % 100)
    order = F.struct("transaction_date", "membership_expire_date", "actual_amount_paid", "is_cancel", "payment_plan_days")
    current = payments.groupBy("msno", _month_number(F.col("transaction_date")).alias("paid_in")).agg(F.max(order).alias("p"))
    by_month = Window.partitionBy("msno").orderBy("paid_in")
    until = F.least(F.lead("paid_in").over(by_month), _month_number(F.col("p.membership_expire_date")), F.lit(months.stop)) - 1
    rate = F.coalesce(F.try_divide(30 * F.col("p.actual_amount_paid"), "p.payment_plan_days"), F.lit(0.0))
    members = (current.withColumns({"until": until, "rate": rate})
               .filter((F.col("p.is_cancel") == 0) & (F.col("until") >= F.col("paid_in")))
               .select("msno", "rate", F.explode(F.sequence("paid_in", "until")).alias("month")))
    by_user = Window.partitionBy("msno").orderBy("month")
    rows = members.select("month", "rate", F.lag("month").over(by_user).alias("before"), F.lag("rate").over(by_user).alias("old"),
                          F.lead("month").over(by_user).alias("after"))
    stayed = F.coalesce(F.col("before") == F.col("month") - 1, F.lit(False))
    new, returning = F.isnull("before"), F.col("before") < F.col("month") - 1
    change = F.col("rate") - F.col("old")
    there = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("members"), F.sum("rate").alias("mrr"),
        F.count_if(new).alias("new_members"), F.sum(F.when(new, F.col("rate"))).alias("new_mrr"),
        F.count_if(returning).alias("returning_members"), F.sum(F.when(returning, F.col("rate"))).alias("returning_mrr"),
        F.sum(F.when(stayed & (change > 0), change)).alias("expansion"),
        F.sum(F.when(stayed & (change < 0), -change)).alias("contraction"))
    lost = (rows.filter(F.coalesce(F.col("after") != F.col("month") + 1, F.lit(True))).groupBy((F.col("month") + 1).alias("month"))
            .agg(F.count(F.lit(1)).alias("lost_members"), F.sum("rate").alias("lost_mrr")))
    every = payments.sparkSession.range(months.start, months.stop).select(F.col("id").cast("int").alias("month"))
    report = every.join(there, "month", "left").join(lost, "month", "left").fillna(0)
    return report.withColumn("month", (F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1).cast("int"))


# Result SQL (DuckDB), over the tables as views.
MONTHLY_RECURRING_REVENUE_SQL = """
WITH months AS (
  SELECT row_number() OVER (ORDER BY d) AS i, (year(d) * 100 + month(d))::INT AS month, (year(d) * 10000 + month(d) * 100 + day(last_day(d)))::INT AS ends
  FROM (SELECT UNNEST(generate_series(DATE '2015-01-01', DATE '2017-03-01', INTERVAL 1 MONTH))::DATE AS d)),
current AS (
  SELECT i, month, ends, msno, arg_max({'c': is_cancel, 'e': membership_expire_date, 'a': actual_amount_paid, 'd': payment_plan_days},
         (transaction_date, membership_expire_date, actual_amount_paid, is_cancel, payment_plan_days)) AS p
  FROM months JOIN payment_txns ON transaction_date <= ends GROUP BY ALL),
m AS (SELECT i, month, msno, CASE WHEN p.d = 0 THEN 0 ELSE 30 * p.a / p.d END AS rate FROM current WHERE p.c = 0 AND p.e > ends),
seen AS (SELECT *, (SELECT min(i) FROM m f WHERE f.msno = m.msno) AS first FROM m),
gained AS (
  SELECT a.month, count(*) AS members, sum(a.rate) AS mrr, count(*) FILTER (WHERE a.i = a.first) AS new_members,
         sum(a.rate) FILTER (WHERE a.i = a.first) AS new_mrr, count(*) FILTER (WHERE b.msno IS NULL AND a.i > a.first) AS returning_members,
         sum(a.rate) FILTER (WHERE b.msno IS NULL AND a.i > a.first) AS returning_mrr,
         sum(a.rate - b.rate) FILTER (WHERE a.rate > b.rate) AS expansion, sum(b.rate - a.rate) FILTER (WHERE a.rate < b.rate) AS contraction
  FROM seen a LEFT JOIN m b ON a.msno = b.msno AND b.i = a.i - 1 GROUP BY a.month),
gone AS (
  SELECT b.i + 1 AS i, count(*) AS lost_members, sum(b.rate) AS lost_mrr
  FROM m b LEFT JOIN m a ON a.msno = b.msno AND a.i = b.i + 1 WHERE a.msno IS NULL GROUP BY b.i)
SELECT month, COALESCE(members, 0), COALESCE(mrr, 0), COALESCE(new_members, 0), COALESCE(new_mrr, 0), COALESCE(returning_members, 0),
       COALESCE(returning_mrr, 0), COALESCE(expansion, 0), COALESCE(contraction, 0), COALESCE(lost_members, 0), COALESCE(lost_mrr, 0)
FROM months LEFT JOIN gained USING (month) LEFT JOIN gone USING (i)
"""

MEMBERSHIP_SPELLS_SQL = """
WITH rows AS (
  SELECT DISTINCT *, TRY_STRPTIME(transaction_date::VARCHAR, '%Y%m%d')::DATE AS paid_on,
         TRY_STRPTIME(membership_expire_date::VARCHAR, '%Y%m%d')::DATE AS expires
  FROM payment_txns WHERE is_cancel = 0 AND transaction_date <= 20170331),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY paid_on, expires, payment_method_id, payment_plan_days,
                               plan_list_price, actual_amount_paid, is_auto_renew) AS place
  FROM rows WHERE expires >= paid_on),
marked AS (
  SELECT *, COALESCE(paid_on - max(expires) OVER (PARTITION BY msno ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 30,
                     TRUE) AS starts
  FROM ordered),
numbered AS (SELECT *, (sum(starts::INT) OVER (PARTITION BY msno ORDER BY place))::INT AS spell FROM marked)
SELECT msno, spell, min(paid_on) AS start_date, max(expires) AS end_date, (max(expires) - min(paid_on))::INT AS days,
       count(*) AS payments, sum(actual_amount_paid) AS total_paid,
       CASE WHEN DATE '2017-03-31' - max(expires) >= 30 THEN 1 ELSE 0 END AS ended
FROM numbered GROUP BY msno, spell
"""

MEMBERSHIP_SURVIVAL_CURVE_SQL = f"""
WITH spells AS ({MEMBERSHIP_SPELLS_SQL}),
channels AS (SELECT msno, first(registered_via ORDER BY registration_init_time, city, registered_via) AS via FROM members GROUP BY msno),
lasted AS (
  SELECT UNNEST(['all', COALESCE(via::VARCHAR, 'unknown')]) AS segment, ended,
         (CASE WHEN ended = 1 THEN end_date ELSE least(end_date, DATE '2017-03-31') END - start_date)::INT AS day
  FROM spells LEFT JOIN channels USING (msno)),
ending AS (SELECT segment, day, count(*) AS ended FROM lasted WHERE ended = 1 GROUP BY segment, day),
risk AS (SELECT e.segment, e.day, e.ended, (SELECT count(*) FROM lasted l WHERE l.segment = e.segment AND l.day >= e.day) AS at_risk
         FROM ending e)
SELECT r.segment, r.day, r.at_risk, r.ended,
       (SELECT product(1 - s.ended / s.at_risk) FROM risk s WHERE s.segment = r.segment AND s.day <= r.day) AS survival
FROM risk r
"""

ROLLING_CHURN_PANEL_SQL = """
WITH months AS (
  SELECT (year(d) * 100 + month(d))::INT AS target_month, d AS day, (year(d) * 10000 + month(d) * 100 + 1)::INT AS starts
  FROM (SELECT UNNEST(generate_series(DATE '2016-01-01', DATE '2017-02-01', INTERVAL 1 MONTH))::DATE AS d)),
live AS (SELECT * FROM payment_txns WHERE is_cancel = 0),
anchor AS (
  SELECT m.target_month, m.day, m.starts, l.msno,
         arg_max(transaction_date, (transaction_date, membership_expire_date)) AS paid,
         arg_max(membership_expire_date, (transaction_date, membership_expire_date)) AS expire_date
  FROM live l JOIN months m ON l.membership_expire_date // 100 = m.target_month AND l.transaction_date < m.starts
  GROUP BY ALL),
labels AS (
  SELECT a.*, CASE WHEN EXISTS (
           SELECT 1 FROM live l WHERE l.msno = a.msno AND l.transaction_date >= a.paid AND l.membership_expire_date > a.expire_date
             AND strptime(l.transaction_date::VARCHAR, '%Y%m%d')::DATE - strptime(a.expire_date::VARCHAR, '%Y%m%d')::DATE < 30)
         THEN 0 ELSE 1 END AS is_churn
  FROM anchor a),
pay AS (
  SELECT a.target_month, a.msno, count(*) AS payment_rows, min(is_auto_renew) AS feature_autorenew,
         avg(plan_list_price - actual_amount_paid) AS feature_discount_mean
  FROM anchor a JOIN payment_txns p ON p.msno = a.msno AND p.transaction_date < a.starts GROUP BY ALL),
heard AS (
  SELECT a.target_month, a.msno, count(*) AS log_rows,
         trunc(avg(num_25))::INT AS avg_num_25, trunc(avg(num_50))::INT AS avg_num_50, trunc(avg(num_75))::INT AS avg_num_75,
         trunc(avg(num_985))::INT AS avg_num_985, trunc(avg(num_unq))::INT AS avg_num_unq,
         sum(num_25)::BIGINT AS sum_num_25, sum(num_50)::BIGINT AS sum_num_50, sum(num_75)::BIGINT AS sum_num_75,
         sum(num_985)::BIGINT AS sum_num_985, sum(num_unq)::BIGINT AS sum_num_unq
  FROM anchor a JOIN user_logs u ON u.msno = a.msno AND u.date < a.starts GROUP BY ALL),
mem AS (
  SELECT msno, min(registration_init_time) AS reg, first(city ORDER BY registration_init_time, city, bd) AS city,
         first(bd ORDER BY registration_init_time, city, bd) AS bd
  FROM members GROUP BY msno)
SELECT l.target_month, l.msno, l.is_churn, l.expire_date, city, bd,
       (l.day - strptime(reg::VARCHAR, '%Y%m%d')::DATE)::INT AS registration_length,
       payment_rows, feature_autorenew, feature_discount_mean, COALESCE(log_rows, 0) AS log_rows,
       avg_num_25, avg_num_50, avg_num_75, avg_num_985, avg_num_unq,
       sum_num_25, sum_num_50, sum_num_75, sum_num_985, sum_num_unq
FROM labels l JOIN pay USING (target_month, msno) LEFT JOIN heard USING (target_month, msno) LEFT JOIN mem USING (msno)
"""
