"""Text quality by a sparse ensemble of rules.

Shallow trees over statistics of the text propose rules: each path from a root is a conjunction of
comparisons.  A logistic regression with an L1 penalty weighs the rules and drops most of them, and what is
left is compiled into one Spark column, so that scoring a corpus is a plain projection.

The model is fitted on a bounded sample of labelled rows.  Its inputs are statistics of the text alone.

Defined results: null and empty texts have the statistics 0 and get a score like any other; null labels do
not take part; where the labels hold a single class, every score is that class's share (0 or 1), and without
any labels 0.5; repeated rows are scored alike; other columns pass through.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, whole_text
from roadpulse.llm.labelled import labelled_sample

SAMPLE_ROWS = 20_000
TREES, DEPTH = 20, 3
PENALTY = 0.001


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, by name."""
    text = whole_text(text)
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    n_words, n_chars = F.size(words), F.greatest(F.char_length(text), F.lit(1))
    return {
        "words": F.log1p(n_words.cast("double")),
        "word_length": n_chars / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_in_line": n_words / F.size(lines),
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")) / n_chars,
        "digits": F.regexp_count(text, F.lit(r"\p{N}")) / n_chars,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / n_chars,
        "stops": F.regexp_count(text, F.lit(r"[.!?](\s|$)")) / n_words,
    }


@dataclass(frozen=True)
class Rule:
    """Comparisons ``(statistic, is_above, threshold)`` that must all hold, and the rule's weight."""
    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(and_, [F.col(name) > limit if above else F.col(name) <= limit
                             for name, above, limit in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The rules of every path from the root in a printed tree, the inner nodes' included."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.append(Rule(tuple(c for _, c in path)))
    return rules


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS,
        id_column: str = "doc_id", text_column: str = "text") -> RuleModel:
    """Learn from ``labels(<id>, <label>)`` with labels 0 and 1."""
    marked = labels.where(F.col(label).isNotNull()).select(id_column, F.col(label).cast("double").alias("_label"))
    sample = labelled_sample(docs.select(id_column, text_column), marked, sample_rows, id_column)
    statistics = text_statistics(F.col(text_column))
    names = list(statistics)
    sample = stored(sample.select("_label", *[c.cast("double").alias(n) for n, c in statistics.items()]),
                    "quality-sample")
    size, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0.0))).head()
    if not 0 < good < size:
        return RuleModel((), 0.0 if not size else 50.0 if good else -50.0)
    # A sample of this size fits a few partitions; more would only cost scheduling.
    rows = sample.coalesce(4).select("_label", array_to_vector(F.array(*names)).alias("inputs")).persist()
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="_label", numTrees=TREES, maxDepth=DEPTH,
                                    featureSubsetStrategy="onethird", seed=9).fit(rows)
    rows.unpersist()
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, names)))
    held = F.array(*[rule.column().cast("double") for rule in rules])
    rows = sample.coalesce(4).select("_label", array_to_vector(held).alias("rules")).persist()
    lasso = LogisticRegression(featuresCol="rules", labelCol="_label", elasticNetParam=1.0, regParam=PENALTY,
                               standardization=False, maxIter=50).fit(rows)
    rows.unpersist()
    weighed = [Rule(rule.conditions, float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleModel(tuple(weighed), float(lasso.intercept))


def score(docs: DataFrame, model: RuleModel, text_column: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the chance, 0 to 1, that a text is of good quality."""
    # The statistics are worked out once for a row, in a column of their own, before the rules read them.
    statistics = F.struct(*[c.cast("double").alias(n) for n, c in text_statistics(F.col(text_column)).items()])
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
                       F.inline(F.array(statistics)))
    total = F.lit(model.intercept)
    for rule in model.rules:
        total = total + F.when(rule.column(), F.lit(rule.weight)).otherwise(F.lit(0.0))
    return rows.select("_row.*", (1 / (1 + F.exp(-total))).alias(name))
