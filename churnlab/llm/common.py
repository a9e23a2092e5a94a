"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnlab.session import materialize

#: The characters that separate words and that comparisons ignore.
ASCII_SPACES = " \t\n\x0b\f\r"

__all__ = ["ASCII_SPACES", "read_documents", "read_embeddings", "read_labels", "whole_text", "without_spaces", "document_key", "slices",
           "packed_text", "materialize"]


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of embeddings, one vector a row."""
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of hand labels (quality and toxicity) of some documents."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with a null read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def without_spaces(text: Column) -> Column:
    """``text`` without ASCII white space.  Plain searches are faster than a
    translation or a pattern, and few texts need more than the first two."""
    common = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    rare, every = F.lit(False), common
    for space in ASCII_SPACES.replace(" ", "").replace("\n", ""):
        rare = rare | F.contains(text, F.lit(space))
        every = F.replace(every, F.lit(space), F.lit(""))
    return F.when(rare, every).otherwise(common)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A key that tells documents apart even when identifiers are null or
    repeat: the identifier together with a hash of the text.  Rows that agree
    in both are the same document."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(whole_text(text_column)).alias("text_hash"))


def slices(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """``batches`` cut into parts of at most ``rows`` rows, for work that needs much
    memory for each row."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def packed_text(column: str) -> Column:
    """The text in UTF-8, compressed by Zstandard, which takes far less room in a
    shuffle than Spark's own compression leaves."""
    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield batch.map(lambda text: compress(text.encode()))

    return pack(column)
