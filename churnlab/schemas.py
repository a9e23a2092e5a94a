"""Declared schemas of the input tables.

Inputs are never inferred.  Dates stay ``yyyyMMdd`` integers as the source
warehouse stores them; operators convert them with
:func:`churnlab.functions.dates.ymd_to_date` where calendar arithmetic is needed.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

MEMBERS = StructType([
    StructField("msno", StringType()),
    StructField("city", IntegerType()),
    StructField("bd", IntegerType()),
    StructField("gender", StringType()),
    StructField("registered_via", IntegerType()),
    StructField("registration_init_time", IntegerType()),
])

PAYMENT_TXNS = StructType([
    StructField("msno", StringType()),
    StructField("payment_method_id", IntegerType()),
    StructField("payment_plan_days", IntegerType()),
    StructField("plan_list_price", DoubleType()),
    StructField("actual_amount_paid", DoubleType()),
    StructField("is_auto_renew", IntegerType()),
    StructField("transaction_date", IntegerType()),
    StructField("membership_expire_date", IntegerType()),
    StructField("is_cancel", IntegerType()),
])

USER_LOGS = StructType([
    StructField("msno", StringType()),
    StructField("date", IntegerType()),
    StructField("num_25", IntegerType()),
    StructField("num_50", IntegerType()),
    StructField("num_75", IntegerType()),
    StructField("num_985", IntegerType()),
    StructField("num_100", IntegerType()),
    StructField("num_unq", IntegerType()),
    StructField("total_secs", DoubleType()),
])

CHURN_LABELS = StructType([
    StructField("msno", StringType()),
    StructField("is_churn", IntegerType()),
])

FEED_LINES = StructType([
    StructField("feed", StringType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("landed_at", TimestampType()),
])

SCORE_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("msno", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("instance", ArrayType(DoubleType())),
])

TABLES = {
    "members": MEMBERS,
    "payment_txns": PAYMENT_TXNS,
    "user_logs": USER_LOGS,
    "churn_labels": CHURN_LABELS,
    "feed_lines": FEED_LINES,
    "score_requests": SCORE_REQUESTS,
}

#: Columns that identify a row and the date columns, per table.  A row with a
#: null in one of these, or a date that is not a real calendar day, cannot be
#: used and is counted as rejected on read.
REQUIRED = {
    "members": ["msno"],
    "payment_txns": ["msno", "transaction_date", "membership_expire_date"],
    "user_logs": ["msno", "date"],
    "churn_labels": ["msno", "is_churn"],
    "feed_lines": ["file_name", "line_no", "line"],
    "score_requests": ["request_id", "received_at"],
}

DATE_COLUMNS = {
    "payment_txns": ["transaction_date", "membership_expire_date"],
    "user_logs": ["date"],
}

#: The seven daily listening measures, in table order.
LOG_MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]
#: The play-count measures summarised by the cohort export (``num_100`` is not).
COHORT_COUNT_MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_unq"]
#: Number of payment-method slots in the multi-hot flags.
N_PAYMENT_METHODS = 45
