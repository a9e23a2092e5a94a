"""Mixing sources of text to target shares by weighted sampling without replacement.

Every source gets a budget of words.  It is filled with whole passes over the source
first, and what is left of it with a sample: each document draws an exponential key,
divided by its quality weight, so that better documents tend to come first, and
documents are taken in the order of their keys until their sizes add up to the budget.

No source is sorted as a whole.  Keys are counted in classes on a logarithmic scale,
on which no class holds more than a few thousandths of a source whatever the weights
are; only the class in which the budget runs out is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlab.llm.common import materialize, whole_text
from churnlab.session import scratch_dir

#: Shares of the sources, in the order of their names, over and over.
SHARE_CYCLE = (5, 2, 1)
#: How often a document may be repeated.
MOST_REPEATS = 3
#: Classes of keys for each factor of e.
KEY_CLASSES = 500

#: Signs that plain prose has few of.
SIGNS = "0123456789#*$%&|<>=_!@^~/\\{}[]"


def word_count(text: Column) -> Column:
    """The number of words: runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plain_prose(text: Column) -> Column:
    """A quality weight from 0.05 to 1 that falls with the share of digits and signs."""
    signs = F.length(text) - F.length(F.translate(text, SIGNS, ""))
    return F.greatest(F.pow(1 - signs / F.greatest(F.length(text), F.lit(1)), F.lit(10.0)), F.lit(0.05))


def source_budgets(sizes: DataFrame, share_cycle: tuple[int, ...] = SHARE_CYCLE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (``source`` and ``source_size``, one row each) with ``target``: the
    words that the mix takes from each source.

    Sources, sorted by name with null last, weigh ``share_cycle`` in turn, and share
    the sum of all sizes by weight.  None gets more than ``most_repeats`` times its
    size; what is over goes to the others by weight.  The windows run over one row for
    each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(share_cycle)
    rows = sizes.withColumn("share", F.element_at(F.array(*map(F.lit, share_cycle)), place + 1)).withColumn(
        "most", F.col("source_size") * most_repeats)
    # A source is full once a unit of weight brings as much as this.
    full_at = F.col("most") / F.col("share")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_shares = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.withColumn("full_at", full_at).withColumn("level", (everything - full_before) / open_shares)
    # The first source that isn't full tells what a unit of weight brings.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_size", F.least(level * F.col("share"), F.col("most").cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weight: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", share_cycle: tuple[int, ...] = SHARE_CYCLE,
                most_repeats: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (both of its source) and ``copies``.

    ``weight`` is a positive quality weight; without one it is :func:`plain_prose`.
    The last document that is taken is the one with which a source comes nearest to its
    target.  The draw depends on the seed, the identifier and the text alone, so a
    repeated run agrees; rows that agree in both draw alike and count one by one.  A null
    text is empty, and a text without words is never taken.  Documents without a source form one of
    their own.  An empty table gives no rows.  Other columns aren't read.
    """
    text = whole_text(text_column)
    # 53 bits of a hash, as a number between 0 and 1 that is neither.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11) + 0.5) / F.lit(2.0 ** 53)
    weight = plain_prose(text) if weight is None else weight
    drawn = materialize(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text).alias("size"),
        (-F.log(draw) / weight).alias("key")).withColumn("key_class", F.floor(F.log("key") * KEY_CLASSES)))
    budgets = source_budgets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), share_cycle, most_repeats)
    budgets = budgets.withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    # The class of keys in which the rest of each budget runs out.
    classes = drawn.groupBy("source", "key_class").agg(F.sum("size").alias("class_size"))
    ends = F.sum("class_size").over(Window.partitionBy("source").orderBy("key_class"))
    last = classes.withColumn("end", ends).withColumnRenamed("source", "of_source").join(
        budgets, F.col("of_source").eqNullSafe(F.col("source")), "right").groupBy(
        "source", "source_size", "target", "passes", "rest").agg(
        F.min(F.when(F.col("end") > F.col("rest"), F.struct("key_class", (F.col("end") - F.col("class_size")).alias("before")))).alias("last"))
    # Written, so that Spark knows its size and sends it to all tasks only if it is small.
    folder = scratch_dir(docs.sparkSession, "source-budgets")
    last.select(F.col("source").alias("of_source"), "source_size", "target", "passes", "rest",
                F.col("last.key_class").alias("last_class"), F.col("last.before").alias("before")).write.parquet(folder)
    planned = drawn.join(docs.sparkSession.read.parquet(folder), F.col("source").eqNullSafe(F.col("of_source")))
    result = ["doc_id", "source", "size", "source_size", "target"]
    in_last = F.coalesce(F.col("key_class") == F.col("last_class"), F.lit(False))

    def copies(once_more: Column) -> Column:
        return F.when(F.col("size") > 0, F.col("passes") + F.coalesce(once_more, F.lit(False)).cast("long")).otherwise(0).alias("copies")

    settled = planned.filter(~in_last).select(*result, copies(F.col("key_class") < F.col("last_class")))
    in_order = Window.partitionBy("of_source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    cut = planned.filter(in_last).withColumn("once_more", middle <= F.col("rest")).select(*result, copies(F.col("once_more")))
    return settled.unionByName(cut)


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: each as often as it says, with all columns.
    Identifiers must be unique; documents without one are left out."""
    copies = mix.filter("copies > 0").select(F.col("doc_id").alias("mixed_id"), "copies")
    rows = docs.select(F.col(id_column).alias("mixed_id"), F.struct("*").alias("row")).join(copies, "mixed_id")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
