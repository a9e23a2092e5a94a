"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables, and returns a DataFrame.  All but the last return documents.  An empty
table passes through as one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlab.llm import line_dedup, personal_data, queries, shingle_join
from churnlab.llm.common import read_documents
from churnlab.session import scratch_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't rejected as toxic.  Null and empty texts stay, and repeated
    rows share their fate."""
    return queries.without_toxic_documents(spark, docs, tables_dir)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of lines that appeared before.  A document of
    which nothing is left goes; one that was null or empty before stays."""
    left = line_dedup.remove_repeated_lines(docs)
    return _measured(left.filter("lines_removed = 0 or trim(text) != ''").drop("lines_removed"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Null and empty texts are no
    duplicates; of rows that repeat identifier and text one stays."""
    return shingle_join.keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind.  A null text stays null."""
    return _measured(personal_data.mask_personal_data(docs, personal_data.fit_field(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of the documents in training sequences.  A null or empty
    text is a piece of its end mark alone."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written to the
    shared scratch folder and read again."""
    docs, folder = read_documents(spark, tables_dir), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
