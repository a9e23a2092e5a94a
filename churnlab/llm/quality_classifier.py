"""Text quality by a sparse ensemble of rules.

Shallow trees over statistics of labelled texts propose rules, each a
conjunction of comparisons along a tree's path.  A lasso logistic regression
keeps the few that matter, and those are compiled into one Spark column
expression that scores any table of statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from churnlab.llm.common import whole_text

#: The statistics that rules compare.
STATISTICS = ("n_words", "word_chars", "distinct_words", "distinct_lines", "upper", "digits", "signs", "sentence_ends",
              "longest_word", "bars")

N_TREES, TREE_DEPTH = 12, 3
LASSO = 0.001

#: A rule: (statistic, "<=" or ">", threshold) for each comparison.
Rule = tuple[tuple[str, str, float], ...]

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGNS = np.zeros(256, bool)
_SIGNS[[code for code in range(33, 127) if not chr(code).isalnum() and chr(code) not in ".,"]] = True


def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch:
            data = text.encode()
            words, lines = data.split(), data.split(b"\n")
            counts = np.bincount(np.frombuffer(data, "u1"), minlength=256)
            letters, size = max(int(counts[_LETTERS].sum()), 1), max(len(data), 1)
            rows.append((len(words), sum(map(len, words)) / max(len(words), 1), len(set(words)) / max(len(words), 1),
                         len(set(lines)) / len(lines), counts[65:91].sum() / letters, counts[48:58].sum() / size,
                         counts[_SIGNS].sum() / size, counts[46] / max(len(words), 1), max(map(len, words), default=0),
                         counts[124] / max(len(words), 1)))
        yield pd.DataFrame(rows, columns=STATISTICS).astype("f8")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The identifier and ``STATISTICS`` of every text (all from the text alone).
    A null or empty text has no words; repeated rows and null identifiers stay,
    and other columns are not read."""
    kind = ", ".join(f"{name} double" for name in STATISTICS)
    measured = F.pandas_udf(_statistics, kind)(whole_text(text_column))
    return docs.select(F.col(id_column), measured.alias("s")).select(id_column, "s.*")


def _paths(node, names: tuple[str, ...], path: Rule = ()) -> Iterator[Rule]:
    """The rule of every node below the root."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), names, (*path, (name, "<=", threshold)))
        yield from _paths(node.rightChild(), names, (*path, (name, ">", threshold)))


def _holds(rule: Rule) -> Column:
    """1 where all comparisons of a rule hold, else 0."""
    return reduce(Column.__and__, (F.col(name) <= value if sign == "<=" else F.col(name) > value
                                   for name, sign, value in rule)).cast("double")


class RuleEnsemble:
    """Rules with weights, and the intercept of their logistic model."""

    def __init__(self, rules: dict[Rule, float], intercept: float):
        self.rules, self.intercept = rules, intercept

    def probability(self) -> Column:
        """The score as a column expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.lit(weight) * _holds(rule)
        return 1 / (1 + F.exp(-total))


def fit_rules(rows: DataFrame, seed: int = 7) -> RuleEnsemble:
    """Fits the ensemble on statistics and ``label`` (0 or 1); rows without a label
    are left out.  With one label alone the score is its share; without any rows
    it is one half."""
    rows = rows.filter("label is not null").select(*STATISTICS, F.col("label").cast("double").alias("label"))
    n, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        share = (ones + 0.5) / (n + 1) if n else 0.5
        return RuleEnsemble({}, float(np.log(share / (1 - share))))
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7, seed=seed).fit(assembled)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), STATISTICS)})
    columns = [f"rule{i}" for i in range(len(rules))]
    fired = rows.select("label", *(_holds(rule).alias(name) for rule, name in zip(rules, columns)))
    fitted = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=100).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(fired))
    weights = fitted.coefficients.toArray()
    return RuleEnsemble({rule: float(w) for rule, w in zip(rules, weights) if w}, float(fitted.intercept))
