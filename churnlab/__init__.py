"""churnlab: subscription-churn analytics on Spark.

From member, payment and daily-listening tables the library derives churn
labels and cohorts, per-user features and padded sequences, repeatable splits
and resamples, segment statistics with exact intervals, and MLlib models with
their metrics and scores.  Every operator is a DataFrame function, so the work
is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
