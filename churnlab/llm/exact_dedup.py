"""Exact duplicates by a content sort.

Texts are compared without their white space.  A range partitioning on the
normalised text (Spark samples the splitters) and a sort inside each partition
place equal texts side by side, where the aggregate compares each text in full
with its neighbour and keeps the best row of the run.  The splitters hold a
text's first characters and a hash of the rest, so that samples of very long
texts stay small and texts with a common beginning are still told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnlab.llm.common import materialize, whole_text, without_spaces

#: Characters of a text that a splitter holds.
LEAD_CHARS = 32

#: Runs of equal texts are cut into this many parts, so that a text that makes up
#: a large share of all rows is spread over many sort partitions.
RUN_PARTS = 1024


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     run_parts: int = RUN_PARTS) -> DataFrame:
    """One row per document with the document that stands for its text.

    Of equal texts the one with the most characters stays, then the one with
    the smallest identifier.  Columns: the identifier, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    A null text is an empty text, and all empty texts are equal.  A null
    identifier sorts before all others.  Rows that repeat an identifier and
    its text count towards ``group_size`` and share one verdict.  An empty
    table gives an empty result, and other columns are not read.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.char_length(whole_text(text_column)).alias("n_chars"),
        without_spaces(whole_text(text_column)).alias("body"))
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), "id"))
    splitter = ["lead", "hash", "part"]
    runs = (rows.select("*", F.substring("body", 1, LEAD_CHARS).alias("lead"), F.xxhash64("body").alias("hash"),
                        F.pmod(F.xxhash64("id", "n_chars"), F.lit(run_parts)).alias("part"))
            .repartitionByRange(*splitter)
            .groupBy(*splitter, "body").agg(best.alias("best"), F.count("*").alias("n")))
    repeated = materialize(
        runs.select(F.sha2("body", 256).alias("digest"), "best", "n")
        .groupBy("digest").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
        .filter("n > 1"))
    members = rows.select("id", "n_chars", F.sha2("body", 256).alias("digest"))
    alone = F.col("n").isNull()
    return members.join(repeated, "digest", "left").select(
        F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.id").eqNullSafe(F.col("id")) & (F.col("best.order") == -F.col("n_chars")))).alias("kept"),
        F.col("digest").alias("text_sha256"))
