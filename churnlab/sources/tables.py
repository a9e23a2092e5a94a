"""Declared-schema scans of the warehouse tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnlab import schemas
from churnlab.functions.dates import ymd_to_date

log = logging.getLogger(__name__)


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``base_dir`` (one Parquet dataset each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; NaN doubles read as null.

    Only the columns a query uses reach the scan (column pruning) and filters
    written after this call are pushed into the Parquet reader.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]
    if doubles:
        df = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})
    return df


def rejected_condition(name: str):
    """Column that is true for a row that cannot be used: a null key or date,
    or a date that is not a real calendar day."""
    cond = F.lit(False)
    for c in schemas.REQUIRED.get(name, []):
        cond = cond | F.col(c).isNull()
    for c in schemas.DATE_COLUMNS.get(name, []):
        cond = cond | ymd_to_date(F.col(c)).isNull()
    return cond


def read_validated(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a table and drop the rows that cannot be used (see
    :func:`rejected_condition`); :func:`rejection_counts` reports them."""
    df = read_table(spark, base_dir, name)
    return df.filter(~rejected_condition(name))


def rejection_counts(spark: SparkSession, base_dir: str, name: str) -> dict:
    """Rows read and rows rejected for one table, logged and returned.

    Only the key and date columns are read (the scan is pruned to them), so
    the count costs a fraction of a pass over the table.
    """
    cols = sorted(set(schemas.REQUIRED.get(name, []) + schemas.DATE_COLUMNS.get(name, [])))
    df = read_table(spark, base_dir, name).select(*cols)
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(rejected_condition(name)).alias("rejected")).first()
    metrics = {"rows": row["rows"], "rejected": row["rejected"]}
    log.warning("table %s: %s rows read, %s rejected", name, metrics["rows"], metrics["rejected"])
    return metrics


def read_csv(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """A CSV export of table ``name`` typed by its declared schema.

    Fields are read as text (no inference) and cast with ``try_cast`` so a
    bad value becomes null instead of failing the job.  A leading unnamed
    index column, as dataframe libraries write it, is dropped.
    """
    schema = schemas.TABLES[name]
    raw = spark.read.option("header", str(header).lower()).csv(path)
    cols = raw.columns
    if len(cols) == len(schema.fields) + 1:
        raw = raw.drop(cols[0])
    raw = raw.toDF(*[f.name for f in schema.fields])
    return raw.select(*[F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def head(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows in a stated order (repeatable, unlike a bare limit)."""
    return df.orderBy(*order).limit(n)


def sql_source(spark: SparkSession, base_dir: str, text: str, **params) -> DataFrame:
    """Run parameterised SQL over the tables below ``base_dir``.

    Each table is registered as a temporary view under its name; values are
    bound as named parameters (``:cutoff``) and table names can be chosen
    with ``IDENTIFIER(:table)``, so nothing is formatted into the text.
    """
    for name in schemas.TABLES:
        if os.path.exists(table_path(base_dir, name)) or "://" in base_dir:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return spark.sql(text, args=params)
