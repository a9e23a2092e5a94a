"""Jobs on membership over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import memberships as MS
from churnlab.plans.context import Tables


def membership_spells(spark: SparkSession, tables_dir: str, as_of: int = MS.AS_OF) -> DataFrame:
    """Each user's unbroken membership spells: the basis for tenure, win-back and
    survival analysis."""
    return MS.membership_spells(Tables(spark, tables_dir).payments, as_of)


def membership_survival_curve(spark: SparkSession, tables_dir: str, as_of: int = MS.AS_OF) -> DataFrame:
    """The share of memberships that still run after each number of days, overall and by
    registration channel."""
    t = Tables(spark, tables_dir)
    return MS.membership_survival_curve(t.payments, t.members, as_of)


def rolling_churn_panel(spark: SparkSession, tables_dir: str, months: tuple[int, ...] = MS.PANEL_MONTHS) -> DataFrame:
    """Every labelled user of many target months, with what was known before each."""
    t = Tables(spark, tables_dir)
    return MS.rolling_churn_panel(t.payments, t.logs, t.members, months)


def monthly_recurring_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and recurring revenue month by month, split into new, returning, changed and
    lost."""
    return MS.monthly_recurring_revenue(Tables(spark, tables_dir).payments)
