"""A quality classifier: a generalised additive model with pairwise interactions.

Each feature is cut into bins and has a lookup table with one score per bin; a few pairs of features have a
two-dimensional table. Training visits the features in turn and fits a shallow regression tree over the bins
to the remaining error, adding a small share of it to the table. A document's score is the sum of the table
entries that its bins select, so it can be read off, feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiary.llm import quality_rules
from topiary.llm.expressions import bind

#: Labelled documents that a model is fitted on, at most; chosen by a hash of their ids.
TRAINING_ROWS = 30_000


def features(text: Column) -> Column:
    """Measures of a whole text as an array of numbers; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    share = lambda pattern, of: F.coalesce(F.try_divide(F.regexp_count(text, F.lit(pattern)).cast("double"), of), F.lit(0.0))

    def of_counts(c: Column) -> Column:
        ratio = lambda a: F.coalesce(F.try_divide(c[a].cast("double"), c["n_words"]), F.lit(0.0))
        return F.array(
            F.log1p(c["n_words"].cast("double")),
            *quality_rules.measures(c).values(),
            ratio("n_repeat_words"),
            share(r"\p{Lu}", F.length(text)),
            share(r"\p{Nd}", F.length(text)),
            share(r"\p{L}", F.length(text)),
            share(r"[.?!](?:\s|$)", c["n_words"]),
        )

    return bind(quality_rules.text_counts(text), of_counts)


@dataclass
class AdditiveModel:
    """Cut points and score table of every feature, coarse cuts and tables of the chosen pairs."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of features."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[j], x[:, j], "right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Newton steps per bin of the tree that best explains gradient sums ``g`` with weights ``h``."""
    if depth:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = np.where(np.minimum(left_h, right_h) >= least, left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1), -1)
        if len(gain) and gain.max() > g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            k = int(gain.argmax()) + 1
            return np.concatenate([_shallow_tree(g[:k], h[:k], depth - 1, least), _shallow_tree(g[k:], h[k:], depth - 1, least)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64, coarse_bins: int = 8, pairs: int = 5) -> AdditiveModel:
    """Fit tables to features ``x`` and labels ``y`` (0 or 1): single features first, then the best pairs."""
    if not len(y):
        raise ValueError("no labelled rows to learn from")
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    coarse = [np.unique(np.quantile(c, np.linspace(0, 1, coarse_bins + 1)[1:-1])) for c in x.T]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts], coarse)
    binned = [np.searchsorted(c, v, "right") for c, v in zip(cuts, x.T, strict=True)]
    total = np.full(len(y), model.intercept)
    least = max(1.0, len(y) * 1e-4)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, b in enumerate(binned):
            g, h = gradients()
            size = len(model.tables[j])
            step = rate * _shallow_tree(np.bincount(b, g, size), np.bincount(b, h, size), 2, least * 0.05)
            model.tables[j] += step
            total += step[b]

    rough = [np.searchsorted(c, v, "right") for c, v in zip(coarse, x.T, strict=True)]
    g, h = gradients()

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        return rough[a] * shape[1] + rough[b], shape

    def explained(pair: tuple[int, int]) -> float:
        at, shape = cells(*pair)
        return float((np.bincount(at, g, shape[0] * shape[1]) ** 2 / (np.bincount(at, h, shape[0] * shape[1]) + 1)).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=explained, reverse=True)[:pairs]
    model.pairs = {p: np.zeros(cells(*p)[1]) for p in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            at, shape = cells(*pair)
            g, h = gradients()
            g2, h2 = (np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))
            # A two-level tree: rows of the table are split first, then each part's columns.
            rows = _shallow_tree(g2.sum(1), h2.sum(1), 1, least * 0.05)
            step = np.empty(shape)
            for value in np.unique(rows):
                part = rows == value
                step[part] = rate * _shallow_tree(g2[part].sum(0), h2[part].sum(0), 1, least * 0.05)
            model.pairs[pair] += step
            total += step.ravel()[at]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on at most ``rows`` labelled documents; only their features reach the driver.

    Without any labelled document, the model gives every text a score of 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    wanted = docs.select(id_col).join(known, id_col).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    chosen = docs.select(id_col, text_col).join(F.broadcast(wanted), id_col)
    sample = chosen.select("_label", features(F.col(text_col)).alias("x")).collect()
    if not sample:
        return AdditiveModel(0.0, [], [], [])
    x = np.array([r["x"] for r in sample], float)
    return fit(x, np.array([r["_label"] for r in sample], float))


def score(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)``: the probability that a document has label 1, from its text alone.

    Null texts are scored as empty ones, repeated rows each get a score, an empty table gives none, and other
    columns are ignored.
    """

    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.predict(x))], ["id", "score"])

    found = docs.select(F.col(id_col), features(F.col(text_col)).alias("x"))
    return found.mapInArrow(predict, f"id {id_type}, score double").withColumnRenamed("id", id_col)
