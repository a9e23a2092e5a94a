"""Removal of passages of three or more lines that appeared before.

Every three consecutive lines make a window.  The lines that a window's later
occurrences in the corpus (after the smallest document, then position) cover are merged
into runs and cut out.  The first occurrence stays, but for lines that a later one, which
overlaps it, covers too: of four equal lines the first is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlab.llm.common import document_key, materialize, whole_text

#: Consecutive lines in a window.
WINDOW_LINES = 3


def _windows(docs: DataFrame) -> DataFrame:
    """A row for each window: the document, its first line's position, and a
    128-bit hash of its lines.  Windows of blank lines alone are left out."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.trim(F.regexp_replace(line, "[\t-\r]", " ")))
    shifted = [F.slice("lines", i + 1, F.greatest(F.size("lines") - WINDOW_LINES + 1, F.lit(0)))
               for i in range(WINDOW_LINES)]
    names = [f"line{i}" for i in range(WINDOW_LINES)]
    return (docs.select("doc", lines.alias("lines")).filter(F.size("lines") >= WINDOW_LINES)
            .select("doc", F.posexplode(F.arrays_zip(*(s.alias(n) for s, n in zip(shifted, names)))).alias("at", "window"))
            .select("doc", "at", *(F.col(f"window.{n}").alias(n) for n in names))
            .filter(F.concat(*names) != "")
            .select("doc", "at", F.xxhash64(*names).alias("hash"), F.xxhash64(F.lit("second"), *names).alias("hash2")))


def _kept_lines(lines: Column, starts: Column) -> Column:
    """``lines`` without those that windows starting at the sorted positions
    ``starts`` cover, in time linear in both."""
    begins = F.concat(F.array(F.lit(0)), F.transform(starts, lambda at: at + WINDOW_LINES))
    ends = F.concat(starts, F.array(F.size(lines)))
    kept = F.filter(F.zip_with(begins, ends, lambda begin, end: F.struct(begin.alias("begin"), end.alias("end"))),
                    lambda run: run["end"] > run["begin"])
    return F.flatten(F.transform(kept, lambda run: F.slice(lines, run["begin"] + 1, run["end"] - run["begin"])))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``lines_removed``.

    Lines are compared without surrounding white space.  A text of fewer than
    three lines has no window and stays as it is, and so does a null text.
    Rows that repeat both identifier and text are one document: both keep
    the same lines.  Null identifiers sort first.  All other
    columns are carried along unchanged, whatever their names; an input column
    ``lines_removed`` is replaced.  An empty table gives an empty result.
    """
    packed = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("doc"),
                         F.col(text_column).alias("text"))
    windows = _windows(packed)
    firsts = materialize(
        windows.groupBy("hash", "hash2")
        .agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"))
    later = windows.join(firsts, ["hash", "hash2"]).filter(F.struct("doc", "at") > F.col("first"))
    covered = later.groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    lines = F.split("text", "\n")
    cut = F.col("starts").isNotNull()
    result = (packed.join(covered, "doc", "left")
              .withColumn("lines", F.when(cut, lines))
              .withColumn("left", F.when(cut, _kept_lines(F.col("lines"), F.col("starts")))))
    columns = [F.when(cut, F.array_join("left", "\n")).otherwise(F.col("text")).alias(name) if name == text_column
               else F.col("row").getField(name).alias(name) for name in docs.columns if name != "lines_removed"]
    return result.select(*columns, F.when(cut, F.size("lines") - F.size("left")).otherwise(0).cast("long").alias("lines_removed"))
