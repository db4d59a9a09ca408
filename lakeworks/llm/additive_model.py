"""Quality classifier: an additive model with pairwise interactions.

Each statistic of a text is cut into bins, and shallow trees boosted in turn over the
statistics add up to one lookup table per statistic; the strongest pairs get a table of
their own. A score is a sum of table entries, looked up for a whole batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeworks.llm.joins import broadcast_if_small
from lakeworks.llm.statistics import text_statistics
from lakeworks.session import materialize, read_named

#: Most labelled documents used for training: those of smallest hash, a uniform sample.
TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 60
PAIR_ROUNDS = 20
PAIRS = 6
RATE = 0.15
RIDGE = 2.0


def features() -> dict[str, Column]:
    """What the model sees of a text; no label, id, language or source."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.col("n_symbols") / words,
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "line_words": F.log1p(F.col("n_words") / lines),
    }


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins into two leaves."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    gain = g**2 / (w + RIDGE) + (total_g - g) ** 2 / (total_w - w + RIDGE) - total_g**2 / (total_w + RIDGE)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin under a tree of at most ``depth`` levels of cuts."""
    gain, cut = _best_cut(gradient, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + RIDGE))
    return np.concatenate([_tree(gradient[p], weight[p], depth - 1) for p in (slice(cut), slice(cut, None))])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts the first statistic, then each side by the second."""
    _, cut = _best_cut(gradient.sum(axis=1), weight.sum(axis=1))
    values, gain = np.zeros_like(gradient), 0.0
    for part in (slice(cut), slice(cut, None)):
        g, w = gradient[part].sum(axis=0), weight[part].sum(axis=0)
        values[part] = _tree(g, w, 1)
        gain += _best_cut(g, w)[0]
    return gain, values


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives the probability of label 1."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, values[:, i], side="right") for i, edges in enumerate(self.edges)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Sum the table entries of each row's bins."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables by Newton boosting of the logistic loss, one statistic after another.

    Without rows every score is one half; with one label only, scores lean to it.
    """
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in values.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(labels):
        return model
    bins, total = model.bins(values), np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            step = RATE * _tree(*(np.bincount(at, s, len(table)) for s in slopes()))
            table += step
            total += step[at]

    def histograms(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return [np.bincount(bins[i] * shape[1] + bins[j], s, shape[0] * shape[1]).reshape(shape) for s in slopes()]

    gains = {pair: _pair_tree(*histograms(*pair))[0] for pair in combinations(range(len(bins)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * _pair_tree(*histograms(i, j))[1]
            table += step
            total += step[bins[i], bins[j]]
    return model


def held_out() -> Column:
    """A third of the documents, by a hash of their id, is never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to ``labels.quality`` on at most ``rows`` labelled documents that are not held out."""
    known = labels.filter(~held_out() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = text_statistics(texts).select(*[c.alias(n) for n, c in features().items()], "quality").toPandas()
    return fit(sample[list(features())].to_numpy(float), sample["quality"].to_numpy(float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; null and empty texts are scored too."""

    @F.pandas_udf(DoubleType())
    def score(statistics: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(statistics.to_numpy(float)))

    statistics = text_statistics(docs.select("doc_id", "text"))
    scored = statistics.select("doc_id", score(F.struct(*[c.alias(n) for n, c in features().items()])).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model trained on ``labels`` does not reject, unchanged; rows with a null id stay."""
    # Written before the filter: Spark would push it down and repeat the statistics inside it.
    scores = materialize(quality_scores(docs, train_quality_model(docs, labels)))
    rejected = materialize(scores.filter("predicted = 0").select("doc_id"))
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(docs.columns)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on the table ``labels`` and score every document of the table ``documents``."""
    docs = read_named(spark, root, "documents")
    return quality_scores(docs, train_quality_model(docs, read_named(spark, root, "labels")))
