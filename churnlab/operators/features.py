"""Per-user features from members, payments and listening logs.

Each builder is one aggregation by ``msno`` over one fact table (plus one
window on the same key for payment gaps), so every table is read and shuffled
once.  Feature frames share the ``msno`` hash partitioning produced by their
aggregates, which lets the joins that assemble training tables reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import aggregates as A
from churnlab.functions.dates import lit_date, ymd_to_date
from churnlab.schemas import LOG_MEASURES

AS_OF = 20170131
POTENTIAL_CHURN_MONTH = (20170201, 20170228)

_MEMBER_ORDER = ["registration_init_time", "city", "registered_via", "bd", "gender"]


def one_member_row(members: DataFrame, with_count: bool = False) -> DataFrame:
    """One member row per ``msno``: the earliest registration, then the
    smallest city, channel, age and gender.  Exact copies and conflicting
    rows collapse deterministically in one map-side-combined aggregate."""
    # Nulls sort after values: a stated attribute wins over a missing one.
    order = [x for c in _MEMBER_ORDER for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))]
    aggs = [F.min(F.struct(*order)).alias("m")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    out = members.groupBy("msno").agg(*aggs)
    cols = ["msno"] + [F.col(f"m.{c}").alias(c) for c in _MEMBER_ORDER]
    if with_count:
        cols.append("rows")
    return out.select(*cols)


def clean_gender(col: Column, unknown: str) -> Column:
    """Trimmed, lower-cased gender; null or blank becomes ``unknown``."""
    g = F.lower(F.trim(col))
    return F.when(g.isNull() | (g == ""), F.lit(unknown)).otherwise(g)


def validated_members(members: DataFrame) -> DataFrame:
    """Cleaned member table: one row per user, normalised gender, a flag for
    plausible ages, the registration as a date and how many rows the user had."""
    one = one_member_row(members, with_count=True)
    return one.select(
        "msno", "city", "bd",
        clean_gender(F.col("gender"), "unknown").alias("gender"),
        "registered_via",
        ymd_to_date(F.col("registration_init_time")).alias("registration_date"),
        F.when((F.col("bd") > 0) & (F.col("bd") < 100), 1).otherwise(0).alias("age_valid"),
        F.col("rows").cast("long").alias("rows"))


def member_features(members: DataFrame, as_of: int = AS_OF) -> DataFrame:
    """Member features: city, age as entered, channel, gender with unknowns
    filled, registration date and days from registration to ``as_of``."""
    one = one_member_row(members)
    reg = ymd_to_date(F.col("registration_init_time"))
    return one.select(
        "msno", "city", "bd",
        clean_gender(F.col("gender"), "Unknown").alias("gender"),
        "registered_via",
        reg.alias("registration_date"),
        F.datediff(lit_date(as_of), reg).alias("register_days"))


def log_feature_aggs(measures=LOG_MEASURES) -> list[Column]:
    """Aggregates behind the log features: row count, first day, and sum,
    mean and sample std (0 for one row) of each measure."""
    aggs = [F.count(F.lit(1)).alias("date_count"), F.min("date").alias("_first")]
    for m in measures:
        total = F.sum(m) if m == "total_secs" else F.sum(m).cast("long")
        aggs += [total.alias(f"{m}_sum"), F.avg(m).alias(f"{m}_mean"),
                 A.std_or_zero(m).alias(f"{m}_std")]
    return aggs


def log_features(logs: DataFrame) -> DataFrame:
    """Per-user listening summary over all rows, repeats and outliers included."""
    out = logs.groupBy("msno").agg(*log_feature_aggs())
    cols = ["msno", "date_count", ymd_to_date(F.col("_first")).alias("date_first")]
    for m in LOG_MEASURES:
        cols += [f"{m}_sum", f"{m}_mean", f"{m}_std"]
    return out.select(*cols)


PAYMENT_ORDER = ["transaction_date", "membership_expire_date", "payment_method_id",
                 "payment_plan_days", "plan_list_price", "actual_amount_paid",
                 "is_auto_renew", "is_cancel"]


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(ymd_to_date(later), ymd_to_date(earlier))


def payment_gaps(payments: DataFrame, gap_policy: str = "null") -> DataFrame:
    """Every payment row (copies kept) with ``d_transaction`` and
    ``d_expire_date``: days since the previous row's transaction date and
    expiry, rows of a user ordered by transaction date, expiry, then every
    other column.

    No window runs over a user's raw rows, so an account with a large share
    of all payments is not one task.  The previous row of the first row of a
    payment day is the last row of the user's previous payment day (its
    expiry is that day's largest); any other row's previous row shares its
    day, and its expiry too unless it is the first row of its expiry, so
    those gaps are 0.  Windows therefore run only over distinct (user, day)
    and (user, day, expiry) keys, which the calendar bounds, and identical
    copies are counted, with only the first copy carrying the gap.
    ``gap_policy='null'`` turns gaps under 1 into null; ``'zero'`` clips
    negative gaps to 0 and keeps zero gaps.
    """
    td, exp = F.col("transaction_date"), F.col("membership_expire_date")
    rest = PAYMENT_ORDER[2:]
    # The joins below would drop rows without a user or date anyway, and the count is never
    # 0.  Said here, both hold for all three uses, so that their plans agree and Spark reads
    # and shuffles the payments once.
    copies = (payments.filter("msno is not null and transaction_date is not null and membership_expire_date is not null")
              .groupBy("msno", *PAYMENT_ORDER).agg(F.count(F.lit(1)).alias("_k")).filter("_k > 0"))
    # Day and expiry summaries come from the distinct rows, not the raw table.
    by_day = copies.groupBy("msno", "transaction_date").agg(
        F.min("membership_expire_date").alias("_min_exp"),
        F.max("membership_expire_date").alias("_max_exp"))
    # Distinct payment days of a user: bounded by the calendar.
    days_w = Window.partitionBy("msno").orderBy("transaction_date")
    by_day = by_day.withColumns({"_prev_td": F.lag("transaction_date").over(days_w),
                                 "_prev_day_exp": F.lag("_max_exp").over(days_w)})
    by_exp = copies.groupBy("msno", "transaction_date", "membership_expire_date").agg(
        F.min(F.struct(*rest)).alias("_first"))
    # Distinct expiries of one user-day: a handful of rows.
    exp_w = Window.partitionBy("msno", "transaction_date").orderBy("membership_expire_date")
    by_exp = by_exp.withColumn("_prev_exp", F.lag("membership_expire_date").over(exp_w))
    j = (copies.join(by_exp, ["msno", "transaction_date", "membership_expire_date"])
         .join(by_day, ["msno", "transaction_date"]))
    first_of_exp = F.struct(*rest) == F.col("_first")
    first_of_day = first_of_exp & (exp == F.col("_min_exp"))
    dt_first = F.when(first_of_day, _days(td, F.col("_prev_td"))).otherwise(F.lit(0))
    de_first = (F.when(first_of_day, _days(exp, F.col("_prev_day_exp")))
                .when(first_of_exp, _days(exp, F.col("_prev_exp"))).otherwise(F.lit(0)))
    copy = F.col("_c")
    d_t = F.when(copy == 1, dt_first).otherwise(F.lit(0))
    d_e = F.when(copy == 1, de_first).otherwise(F.lit(0))
    if gap_policy == "null":
        d_t, d_e = F.when(d_t >= 1, d_t), F.when(d_e >= 1, d_e)
    else:
        d_t = F.when(d_t.isNotNull(), F.greatest(d_t, F.lit(0)))
        d_e = F.when(d_e.isNotNull(), F.greatest(d_e, F.lit(0)))
    expanded = j.withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))))
    return expanded.select("msno", "payment_method_id", "payment_plan_days", "plan_list_price",
                           "actual_amount_paid", "is_auto_renew", "transaction_date",
                           "membership_expire_date", "is_cancel",
                           d_t.cast("int").alias("d_transaction"),
                           d_e.cast("int").alias("d_expire_date"))


def transaction_row_features(payments: DataFrame, gap_policy: str = "null",
                             month: tuple[int, int] = POTENTIAL_CHURN_MONTH) -> DataFrame:
    """Per-payment features: discount, free flag, price per day, plan
    length, gaps since the previous payment (:func:`payment_gaps`) and the
    potential-churn flag."""
    paid, days = F.col("actual_amount_paid"), F.col("payment_plan_days")
    discount = F.col("plan_list_price") - paid
    amtperday = F.when(days != 0, paid / days).when(paid > 0, F.lit(0.0))
    rows = payment_gaps(payments, gap_policy)
    return rows.withColumns({
        "discount_amount": discount,
        "discount_positive": F.greatest(discount, F.lit(0.0)),
        "is_discount": (discount > 0).cast("int"),
        "free": (paid == 0).cast("int"),
        "amtperday": amtperday.cast("double"),
        "length": F.datediff(ymd_to_date(F.col("membership_expire_date")),
                             ymd_to_date(F.col("transaction_date"))),
        "potential_churn": ((F.col("is_auto_renew") == 0)
                            & F.col("membership_expire_date").between(*month)).cast("int"),
    }).select("msno", "payment_method_id", "payment_plan_days", "plan_list_price",
              "actual_amount_paid", "is_auto_renew", "transaction_date", "membership_expire_date",
              "is_cancel", "discount_amount", "discount_positive", "is_discount", "free",
              "amtperday", "length", "d_transaction", "d_expire_date", "potential_churn")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def transaction_feature_aggs(spread: bool = False, amtperday_std: bool = True,
                             has_discount_names: bool = False) -> list[Column]:
    """The per-user payment feature aggregates over row features."""
    first = F.min(F.struct("transaction_date", "membership_expire_date"))
    first_length = F.datediff(ymd_to_date(first["membership_expire_date"]),
                              ymd_to_date(first["transaction_date"]))
    price_spread = ((A.value_range, "range") if spread else (A.std, "std"))
    aggs = [
        A.nunique("payment_method_id").alias("payment_method_id_nunique"),
        A.most_common("payment_method_id").alias("payment_method_id_most_common"),
        A.nunique("payment_plan_days").alias("payment_plan_days_nunique"),
        A.most_common("payment_plan_days").alias("payment_plan_days_most_common"),
    ]
    for c in ("plan_list_price", "actual_amount_paid"):
        aggs += [A.nunique(c).alias(f"{c}_nunique"), A.most_common(c).alias(f"{c}_most_common"),
                 F.avg(c).alias(f"{c}_mean"),
                 price_spread[0](c).cast("double").alias(f"{c}_{price_spread[1]}")]
    disc_has = "discount_positive_has_discount" if has_discount_names else "discount_positive_binary_has"
    aggs += [
        A.pcet_of_zero("is_auto_renew").alias("is_auto_renew_pcet_of_zero"),
        A.change_or_not("is_auto_renew").alias("is_auto_renew_change_or_not"),
        A.most_common("is_auto_renew").alias("is_auto_renew_most_common"),
        F.avg("is_cancel").alias("is_cancel_mean"),
        A.change_or_not("is_cancel").alias("is_cancel_change_or_not"),
        _zero(A.find_positive_pct("discount_amount")).alias("discount_amount_find_positive_pct"),
        _zero(F.avg("discount_amount")).alias("discount_amount_mean"),
        _zero(F.sum("discount_amount")).alias("discount_amount_sum"),
        A.binary_has("discount_positive").alias(disc_has),
        A.binary_has("potential_churn").alias("potential_churn_binary_has"),
        _zero(F.avg("free")).alias("free_mean"),
        F.coalesce(A.binary_has("free"), F.lit(0)).alias("free_binary_has"),
        _zero(F.avg("length")).alias("length_mean"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("length_sum"),
        _zero(A.std("length")).alias("length_std"),
        _zero(F.avg("amtperday")).alias("amtperday_mean"),
    ]
    if amtperday_std:
        aggs.append(_zero(A.std("amtperday")).alias("amtperday_std"))
    aggs += [
        _zero(F.avg("d_transaction")).alias("d_transaction_mean"),
        _zero(A.std("d_transaction")).alias("d_transaction_std"),
        _zero(F.avg("d_expire_date")).alias("d_expire_date_mean"),
        _zero(A.std("d_expire_date")).alias("d_expire_date_std"),
        ymd_to_date(first["transaction_date"]).alias("transaction_date_first"),
        (F.coalesce(F.sum("d_expire_date"), F.lit(0)) + first_length).cast("long")
        .alias("membership_days"),
    ]
    return aggs


def transaction_features(payments: DataFrame) -> DataFrame:
    """35 per-user payment features: plan and price habits, discounts, free
    periods, plan lengths, renewal gaps and membership days."""
    rows = transaction_row_features(payments)
    return rows.groupBy("msno").agg(*transaction_feature_aggs())


# Plan days implied by how much a payment exceeds its list price: excess
# amount -> plan days.
OVERPAYMENT_PLAN_DAYS = {
    35: 7,
    100: 30, 119: 30, 129: 30, 131: 30, 134: 30, 149: 30, 150: 30,
    300: 60,
    400: 80,
    447: 90, 450: 90, 480: 90,
    536: 180, 799: 180, 894: 180, 930: 180,
    1788: 365,
}


def plan_price_repair(payments: DataFrame, drop_zero_days: bool = False) -> DataFrame:
    """Repair payments that paid more than the list price.

    The list price is raised to the amount paid, the discount becomes 0 and
    the plan days are inferred from the excess where it is a known plan
    price; other rows keep their values with ``discount_amount = list - paid``.
    """
    mapping = F.create_map(*[x for k, v in OVERPAYMENT_PLAN_DAYS.items()
                             for x in (F.lit(float(k)), F.lit(v))])
    paid, listed = F.col("actual_amount_paid"), F.col("plan_list_price")
    over = paid > listed
    days = F.coalesce(F.try_element_at(mapping, paid - listed), F.col("payment_plan_days"))
    out = payments.select(
        "msno", "payment_method_id",
        F.when(over, days).otherwise(F.col("payment_plan_days")).alias("payment_plan_days"),
        F.when(over, paid).otherwise(listed).alias("plan_list_price"),
        "actual_amount_paid", "is_auto_renew", "transaction_date",
        "membership_expire_date", "is_cancel",
        F.when(over, F.lit(0.0)).otherwise(listed - paid).alias("discount_amount"),
        over.cast("int").alias("repaired"))
    if drop_zero_days:
        out = out.filter(F.col("payment_plan_days") != 0)
    return out


def repaired_transaction_features(payments: DataFrame, gap_policy: str = "null",
                                  drop_zero_days: bool = False) -> DataFrame:
    """Payment features after :func:`plan_price_repair`.

    Compared with :func:`transaction_features`: prices are summarised by
    their range instead of their std, the discount flag is named
    ``*_has_discount``, there is no ``amtperday_std``, and ``gap_policy``
    chooses between null gaps (default) and clipping negative gaps to 0.
    """
    repaired = plan_price_repair(payments, drop_zero_days).drop("discount_amount", "repaired")
    rows = transaction_row_features(repaired, gap_policy=gap_policy)
    return rows.groupBy("msno").agg(*transaction_feature_aggs(
        spread=True, amtperday_std=False, has_discount_names=True))


def payment_profile_aggs(feature_filter: Column | None = None) -> dict:
    """Always-auto-renew, mean discount and the method bit mask, optionally
    restricted to rows matching ``feature_filter``."""
    def only(c: Column) -> Column:
        return c if feature_filter is None else F.when(feature_filter, c)
    return {
        "feature_autorenew": F.min(only(F.col("is_auto_renew"))),
        "feature_discount_mean": F.avg(only(F.col("plan_list_price") - F.col("actual_amount_paid"))),
        "method_mask": A.method_mask_expr(only(F.col("payment_method_id"))),
        "feature_rows": F.count(only(F.lit(1))),
    }


def payment_profile_flags(payments: DataFrame) -> DataFrame:
    """Per user: 1 only if every payment auto-renews, the mean signed
    discount, a flag per payment method 1..45 ever used, and the row count."""
    aggs = payment_profile_aggs()
    out = payments.groupBy("msno").agg(*[v.alias(k) for k, v in aggs.items()])
    return out.select("msno", "feature_autorenew", "feature_discount_mean",
                      *A.mask_to_columns(F.col("method_mask")),
                      F.col("feature_rows").alias("payment_rows"))


def cross_table_features(df: DataFrame) -> DataFrame:
    """Listening share of membership, days from registration to first
    payment, and membership share of tenure.  Ratios are capped at 1; a
    positive number over zero gives 1 and anything else over zero null."""
    def capped_ratio(num: Column, den: Column) -> Column:
        r = F.when(den != 0, num / den).when(num > 0, F.lit(1.0))
        return F.when(r > 1, F.lit(1.0)).otherwise(r)
    return df.withColumns({
        "listen_member_pct": capped_ratio(F.col("date_count").cast("double"),
                                          F.col("membership_days").cast("double")),
        "register_member_sub": F.datediff(F.col("transaction_date_first"),
                                          F.col("registration_date")),
        "member_register_pct": capped_ratio(F.col("membership_days").cast("double"),
                                            F.col("register_days").cast("double")),
    })


def merged_training_table(labels: DataFrame, members: DataFrame, logs: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Labelled users with member, listening and payment features side by
    side, plus the cross-table ratios: key, label and 64 features.  Users
    missing from any table are dropped (inner joins on ``msno``)."""
    mem = member_features(members)
    lf = log_features(logs)
    tf = transaction_features(payments)
    df = (labels.select("msno", "is_churn")
          .join(mem, "msno").join(lf, "msno").join(tf, "msno"))
    df = cross_table_features(df)
    return df.drop("registration_date", "date_first", "transaction_date_first")


def logs_only_training_table(labels: DataFrame, members: DataFrame, logs: DataFrame) -> DataFrame:
    """Labelled members with listening rows: label plus the 22 log features."""
    lf = log_features(logs).drop("date_first")
    users = labels.select("msno", "is_churn").join(members.select("msno"), "msno", "left_semi")
    return users.join(lf, "msno")


def members_without_logs_table(labels: DataFrame, members: DataFrame, payments: DataFrame,
                               logs: DataFrame) -> DataFrame:
    """Labelled members who paid but never listened, with member features,
    membership days and payment row count."""
    mem = member_features(members).select("msno", "city", "bd", "gender", "registered_via",
                                          "register_days")
    rows = transaction_row_features(payments)
    first = F.min(F.struct("transaction_date", "membership_expire_date"))
    pay = rows.groupBy("msno").agg(
        (F.coalesce(F.sum("d_expire_date"), F.lit(0))
         + F.datediff(ymd_to_date(first["membership_expire_date"]),
                      ymd_to_date(first["transaction_date"]))).cast("long").alias("membership_days"),
        F.count(F.lit(1)).alias("payment_rows"))
    return (labels.select("msno", "is_churn")
            .join(logs.select("msno").distinct(), "msno", "left_anti")
            .join(mem, "msno").join(pay, "msno")
            .select("msno", "is_churn", "city", "bd", "gender", "registered_via",
                    "register_days", "membership_days", "payment_rows"))
