"""Toxicity by cumulative-link ordinal regression on sparse text features.

A text's features are its distinct words and word beginnings (the first four, five and six letters, which
stand for inflected forms).  One weight for each feature is shared by all severity grades; ordered thresholds
cut the weighted sum into grades, and the expected severity is the sum of the chances of exceeding each.

Features are the words that labelled documents with a grade above 0 hold significantly more often.  The model
is fitted on a bounded sample of labelled rows and is a small table of weights; every text is scored whole.

Defined results: null and empty texts have no features and get the severity of a text without any toxic word;
labels that are null do not take part; without labels of two grades nothing can be learnt, and every severity
is 0; repeated rows are scored alike; other columns pass through.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, whole_text, with_arrow_column
from roadpulse.llm.labelled import labelled_sample

SAMPLE_ROWS = 20_000
MOST_FEATURES = 5_000
LEAST_DOCUMENTS = 4
LEAST_EXCESS = 4.0
BEGINNINGS = (4, 5, 6)
KNOWN_WORDS = 100_000


def text_words(text: Column) -> Column:
    return F.split(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a hyphen."""
    return [word, *[word[:n] + "-" for n in BEGINNINGS if len(word) >= n]]


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature, and the thresholds between the grades in rising order."""
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """For each weighted sum, the chance of exceeding each threshold."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - sums[:, None], -500, 500)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, penalty: float = 0.1,
                steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model for sparse 0/1 features.

    Feature ``columns[i]`` is present in row ``rows[i]``.  The thresholds are a first one and positive gaps, so
    they stay ordered; the penalised likelihood is climbed with steps scaled to each parameter.
    """
    levels = int(grades.max())
    above = grades[:, None] > np.arange(levels)
    shares = np.clip(above.mean(axis=0), 1e-6, 1 - 1e-6)
    starts = np.log(1 / shares - 1)
    weights, first, gaps = np.zeros(features), starts[0], np.log(np.maximum(np.diff(starts), 1e-2))
    values = np.concatenate([weights, [first], gaps])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    picks = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, thresholds = values[:features], values[features] + np.cumsum([0, *np.exp(values[features + 1:])])
        sums = np.bincount(rows, weights[columns], len(grades))
        over = 1 / (1 + np.exp(np.clip(thresholds - sums[:, None], -30, 30)))
        # Chance of the observed grade: exceeding its lower threshold but not the upper one.
        edges = np.concatenate([np.ones((len(grades), 1)), over, np.zeros((len(grades), 1))], axis=1)
        slopes = edges * (1 - edges)
        low, high = edges[picks, grades], edges[picks, grades + 1]
        chance = np.maximum(low - high, 1e-12)
        slope = (slopes[picks, grades] - slopes[picks, grades + 1]) / chance
        by_threshold = np.zeros(levels)
        np.add.at(by_threshold, grades[grades > 0] - 1, -(slopes[picks, grades] / chance)[grades > 0])
        np.add.at(by_threshold, grades[grades < levels], (slopes[picks, grades + 1] / chance)[grades < levels])
        onward = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, slope[rows], features) - penalty * weights,
                                   onward[:1], onward[1:] * np.exp(values[features + 1:])])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        values = values + 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return values[:features], values[features] + np.cumsum([0, *np.exp(values[features + 1:])])


def _feature_column(text: Column) -> Column:
    words = F.array_distinct(F.filter(text_words(text), lambda w: w != ""))
    beginnings = [F.transform(F.filter(words, lambda w, n=n: F.char_length(w) >= n),
                              lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("-"))) for n in BEGINNINGS]
    return F.array_distinct(F.concat(words, *beginnings))


def fit(docs: DataFrame, labels: DataFrame, grade: str = "toxic", sample_rows: int = SAMPLE_ROWS,
        id_column: str = "doc_id", text_column: str = "text") -> OrdinalModel:
    """Learn from ``labels(<id>, <grade>)``; a grade is a whole number from 0 (clean) upwards.

    Labels that only say toxic or not (0 and 1) are graded first: a toxic document's severity is 1, 2 or 3 by
    how many of the telling words it holds, a third of the toxic documents each.
    """
    marked = labels.where(F.col(grade).isNotNull()).select(id_column, F.col(grade).cast("int").alias("_grade"))
    sample = labelled_sample(docs.select(id_column, text_column), marked, sample_rows, id_column)
    sample = stored(sample.select("_grade", F.monotonically_increasing_id().alias("_row"),
                                  _feature_column(F.col(text_column)).alias("features")), "toxic-sample")
    size, toxic = sample.agg(F.count(F.lit(1)), F.count(F.when(F.col("_grade") > 0, 1))).head()
    if not 0 < toxic < size:
        return OrdinalModel({}, ())
    # Excess of toxic documents among those that hold a feature, in standard deviations.
    n, k = F.count(F.lit(1)), F.count(F.when(F.col("_grade") > 0, 1))
    share = toxic / size
    counts = sample.select("_grade", F.explode("features").alias("feature")).groupBy("feature").agg(
        n.alias("n"), k.alias("k")).withColumn("excess", (F.col("k") - F.col("n") * share)
                                               / F.sqrt(F.col("n") * share * (1 - share)))
    telling = counts.where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("excess") >= LEAST_EXCESS))
    features = [r["feature"] for r in telling.orderBy(F.desc("excess"), "feature").limit(MOST_FEATURES).collect()]
    known = F.array_intersect("features", F.array(*map(F.lit, features)).cast("array<string>"))
    found = sample.orderBy("_row").select("_grade", known.alias("found")).collect()

    grades = np.array([r["_grade"] for r in found])
    number = {feature: i for i, feature in enumerate(features)}
    columns = np.array([number[f] for f in chain.from_iterable(r["found"] for r in found)], int)
    rows = np.repeat(np.arange(len(found)), [len(r["found"]) for r in found])
    if grades.max() == 1:
        held = np.bincount(rows, minlength=len(found))
        grades = np.where(grades == 1, 1 + np.searchsorted(np.quantile(held[grades == 1], [1 / 3, 2 / 3]), held), 0)
    _, grades = np.unique(grades, return_inverse=True)  # grades without any document have no threshold
    weights, thresholds = fit_ordinal(rows, columns, grades, len(features))
    return OrdinalModel(dict(zip(features, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def score(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic_chance``, that of any grade above 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sums: dict[str, tuple[str, ...]] = {}

    def make(texts: pa.Array) -> pa.Array:
        weights = shared.value.weights
        distinct = texts.flatten().dictionary_encode()
        words = distinct.dictionary.to_pylist()
        if len(sums) > KNOWN_WORDS:
            sums.clear()
        for word in words:
            if word not in sums:
                sums[word] = tuple(f for f in word_features(word) if f in weights)
        telling = np.fromiter((bool(sums[word]) for word in words), bool, len(words))
        codes = distinct.indices.to_numpy()
        at = np.flatnonzero(telling[codes])
        owner = np.searchsorted(texts.offsets.to_numpy() - texts.offsets[0].as_py(), at, side="right") - 1
        found: list[set[str]] = [set() for _ in range(len(texts))]
        for doc, code in zip(owner.tolist(), codes[at].tolist(), strict=True):
            found[doc].update(sums[words[code]])
        chances = shared.value.chances(np.array([sum(map(weights.get, f)) for f in found], float))
        severity = chances.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(severity), pa.array(chances[:, 0] if chances.shape[1] else severity)], ["severity", "chance"])

    scored = with_arrow_column(docs, text_words(F.col(text_column)), "_score",
                               "struct<severity: double, chance: double>", make)
    return scored.select(*[scored[f"`{c}`"] for c in docs.columns], F.col("_score.severity").alias("severity"),
                         F.col("_score.chance").alias("toxic_chance"))
