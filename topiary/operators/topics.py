"""Topic modelling with Spark ML's LDA, and the reports built on a trained model.

Reproducibility: online LDA samples a fraction of documents per partition at every iteration, so the
same seed only reproduces a model when documents sit in the same partitions in the same order. The
training input is therefore laid out by a fixed hash partitioning on ``doc_id`` (a fixed partition
count, independent of how the input arrived) and sorted within partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_K = 10
DEFAULT_MAX_ITER = 10
DEFAULT_SEED = 1
DEFAULT_TERMS_PER_TOPIC = 10
# Training partitions: one per this many documents, within these bounds. The count depends on the
# corpus size only, never on how the input arrived, so a seed reproduces the same model; it stays
# small on small corpora, where per-task overhead (a k x vocabulary statistics matrix per task)
# would dominate, and grows with the corpus up to the upper bound.
DOCS_PER_TRAINING_PARTITION = 2_500
MAX_TRAINING_PARTITIONS = 8_192


def training_partitions(corpus_size: int) -> int:
    return max(1, min(MAX_TRAINING_PARTITIONS, -(-corpus_size // DOCS_PER_TRAINING_PARTITION)))


@dataclass
class TopicModel:
    """A trained model with the vocabulary it was trained on (term_id order)."""

    model: LDAModel
    vocabulary: DataFrame
    k: int
    corpus_size: int


def mini_batch_fraction(corpus_size: int) -> float:
    """0.05 + 1/N, clamped to 1 (one document would otherwise ask for 105%)."""
    if corpus_size <= 0:
        raise ValueError("cannot train a topic model on an empty corpus")
    return min(1.0, 0.05 + 1.0 / corpus_size)


def training_layout(vectors: DataFrame, num_partitions: int, id_col: str = "doc_id") -> DataFrame:
    """Deterministic placement of documents: hash of the id into a fixed number of partitions.

    An explicit partition count is kept as is by adaptive execution (it never coalesces it).
    """
    return vectors.repartition(num_partitions, id_col).sortWithinPartitions(id_col)


def fit_lda(
    vectors: DataFrame,
    vocabulary: DataFrame,
    corpus_size: int,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
    id_col: str = "doc_id",
    features_col: str = "features",
    laid_out: bool = False,
) -> TopicModel:
    """Train LDA on ``(doc_id, features)`` count vectors.

    Online variational Bayes uses the mini-batch fraction ``min(1, 0.05 + 1/N)``, priors ``1/k``
    (left to Spark's automatic choice), the document prior not learned, learning offset 1024 and
    decay 0.51. ``laid_out`` vectors come from :func:`training_layout` and are cached already.
    """
    if corpus_size <= 0:
        raise ValueError("cannot train a topic model on an empty corpus")
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", seed=seed, featuresCol=features_col)
    lda = lda.setSubsamplingRate(mini_batch_fraction(corpus_size)).setOptimizeDocConcentration(False)
    if laid_out:
        return TopicModel(model=lda.fit(vectors), vocabulary=vocabulary, k=k, corpus_size=corpus_size)
    parts = num_partitions or training_partitions(corpus_size)
    layout = training_layout(vectors.select(id_col, features_col), parts, id_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = lda.fit(layout)
    finally:
        layout.unpersist()
    return TopicModel(model=model, vocabulary=vocabulary, k=k, corpus_size=corpus_size)


def describe_topics(topic_model: TopicModel, terms_per_topic: int = DEFAULT_TERMS_PER_TOPIC) -> DataFrame:
    """``(topic, rank, term_id, term, weight)``: each topic's heaviest terms, ties by term_id.

    The topic matrix is driver-side by design (k x vocabulary); term ids are resolved to words by a
    broadcast join against the bounded vocabulary.
    """
    described = topic_model.model.describeTopics(terms_per_topic)
    exploded = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "tw"),
    ).select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_id"),
        F.col("tw.termWeights").alias("weight"),
    )
    vocab = F.broadcast(topic_model.vocabulary.select("term_id", "term"))
    return exploded.join(vocab, "term_id").select("topic", "rank", "term_id", "term", "weight")


def topic_term_distributions(topic_model: TopicModel) -> DataFrame:
    """``(topic, term_id, term, weight)`` for every (topic, vocabulary term): each topic's full distribution."""
    vocab_size = topic_model.vocabulary.count()
    return describe_topics(topic_model, int(vocab_size)).select("topic", "term_id", "term", "weight")


def document_topic_vectors(topic_model: TopicModel, vectors: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, weights array<double>)``: each document's topic mixture (all 0 without vocabulary terms)."""
    scored = topic_model.model.transform(vectors.select(id_col, "features"))
    return scored.select(id_col, vector_to_array("topicDistribution").alias("weights"))


def document_topics(topic_model: TopicModel, vectors: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, topic, weight)``: one row per document and topic."""
    mixtures = document_topic_vectors(topic_model, vectors, id_col)
    return mixtures.select(id_col, F.posexplode("weights").alias("topic", "weight")).select(
        id_col, F.col("topic").cast("int").alias("topic"), "weight"
    )


def dominant_topic(topic_model: TopicModel, vectors: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, topic, weight)``: the most likely topic of each document with a vocabulary term.

    A document without vocabulary terms has an all-zero mixture and gives no row. ``array_position``
    returns the first maximum, so ties go to the lowest topic number.
    """
    mixtures = document_topic_vectors(topic_model, vectors, id_col)
    best = F.array_max("weights")
    return mixtures.where(best > 0).select(
        id_col,
        (F.array_position("weights", best) - 1).cast("int").alias("topic"),
        best.alias("weight"),
    )


def topic_document_counts(topic_model: TopicModel, vectors: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(topic, documents)`` for topics 0..k-1; zero when a topic dominates no document."""
    spark: SparkSession = vectors.sparkSession
    counts = dominant_topic(topic_model, vectors, id_col).groupBy("topic").agg(F.count(F.lit(1)).alias("documents"))
    topics = spark.range(topic_model.k).select(F.col("id").cast("int").alias("topic"))
    return topics.join(F.broadcast(counts), "topic", "left").select(
        "topic", F.coalesce("documents", F.lit(0).cast("bigint")).alias("documents")
    )


def topic_coherence(topic_model: TopicModel, vectors: DataFrame, terms_per_topic: int = DEFAULT_TERMS_PER_TOPIC) -> DataFrame:
    """``(topic, terms, coherence)``: each topic's heaviest terms, and how often they occur in the same documents.

    Coherence sums ln((D(a, b) + 1) / D(a)) over all pairs of these terms, a being the heavier one; D counts the
    documents with a term, or with both. It is 0 at best, and falls with every pair that documents keep apart.

    One pass turns every document into one small number for each topic that it touches, with a bit for each of the
    topic's terms that it holds. Equal numbers are counted in each task, so at most ``2 ** terms_per_topic`` rows a
    topic are exchanged, however large the corpus is.
    """
    if not 1 <= terms_per_topic <= 30:
        raise ValueError("terms_per_topic must be between 1 and 30")
    spark: SparkSession = vectors.sparkSession
    heaviest = describe_topics(topic_model, terms_per_topic).orderBy("topic", "rank").collect()
    chosen: dict[int, list] = {}
    for row in heaviest:
        chosen.setdefault(row["topic"], []).append(row)
    every = F.array(*[F.lit(i) for i in sorted({r["term_id"] for r in heaviest})])
    held = vectors.select(F.array_intersect(F.unwrap_udt("features")["indices"], every).alias("held"))
    bits = [
        F.struct(F.lit(topic).alias("topic"), sum((F.array_contains("held", r["term_id"]).cast("int") * 2**i for i, r in enumerate(rows)), F.lit(0)).alias("bits"))
        for topic, rows in chosen.items()
    ]
    sets = held.where(F.size("held") > 0).select(F.inline(F.array(*bits))).where("bits > 0").groupBy("topic", "bits").agg(F.count(F.lit(1)).alias("n"))
    table = spark.createDataFrame([(t, [r["term"] for r in rows]) for t, rows in chosen.items()], "topic int, terms array<string>")
    pairs = table.select("topic", F.explode(F.sequence(F.lit(0), F.size("terms") - 1)).alias("a"), F.size("terms").alias("n_terms"))
    pairs = pairs.where("a < n_terms - 1").select("topic", "a", F.explode(F.sequence(F.col("a") + 1, F.col("n_terms") - 1)).alias("b"))
    has_a, has_b = (F.expr(f"getbit(bits, {x}) = 1") for x in "ab")
    counted = pairs.join(sets, "topic").groupBy("topic", "a", "b").agg(F.sum(F.when(has_a, F.col("n"))).alias("one"), F.sum(F.when(has_a & has_b, F.col("n")).otherwise(0)).alias("both"))
    scores = counted.groupBy("topic").agg(F.sum(F.log((F.col("both") + 1) / F.col("one"))).alias("coherence"))
    return table.join(scores, "topic", "left").select("topic", "terms", F.coalesce("coherence", F.lit(0.0)).alias("coherence"))


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ln(gamma(x)) for positive x: its asymptotic series at x + 8, brought back by recurrence."""
    y = x + 8.0
    r = 1 / (y * y)
    series = np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240)))
    return series - sum(1 / (x + i) for i in range(8))


def _log_gamma(x: np.ndarray | float) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(x)


def _dirichlet_bound(prior: np.ndarray | float, found: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """For each row of ``found``, a Dirichlet distribution with expected logarithms ``logs``, what it adds to the bound."""
    prior = np.broadcast_to(prior, found.shape[1:])
    ends = _log_gamma(prior.sum()) - _log_gamma(prior).sum() - _log_gamma(found.sum(axis=1))
    return ((prior - found) * logs + _log_gamma(found)).sum(axis=1) + ends


def _expected_logs(found: np.ndarray) -> np.ndarray:
    return _digamma(found) - _digamma(found.sum(axis=1, keepdims=True))


def log_likelihood(topic_model: TopicModel, vectors: DataFrame) -> float:
    """The variational lower bound on the log-likelihood of all count vectors.

    It is the bound of ``LDAModel.logLikelihood``, which works out the exponentials of the whole topic matrix anew for
    every document. Here the model gives each document's mixture, and the bound follows from it: the parameters of a
    document's distribution over topics are its mixture times the sum of its counts and priors. Documents without
    vocabulary terms add nothing.
    """
    model = topic_model.model
    topics = model.topicsMatrix().toArray().T
    term_prior = model.getTopicConcentration() if model.isSet("topicConcentration") else 1 / topic_model.k
    doc_prior = model.estimatedDocConcentration().toArray()
    logs = _expected_logs(topics)
    weights = np.exp(logs)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            terms, counts, mixtures = (c.flatten().to_numpy() for c in batch.columns)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            totals = np.bincount(rows, counts, len(sizes)) + doc_prior.sum()
            found = mixtures.reshape(len(sizes), len(doc_prior)) * totals[:, None]
            expected = _expected_logs(found)
            likely = np.zeros(len(terms))
            for share, topic in zip(np.exp(expected).T, weights, strict=True):
                likely += share[rows] * topic[terms]
            value = counts @ np.log(likely) + _dirichlet_bound(doc_prior, found, expected).sum()
            yield pa.RecordBatch.from_arrays([pa.array([float(value)])], ["bound"])

    scored = model.transform(vectors.select("features"))
    vector = F.unwrap_udt("features")
    entries = scored.select(vector["indices"].alias("terms"), vector["values"].alias("counts"), vector_to_array("topicDistribution").alias("mixture"))
    documents = entries.where(F.size("terms") > 0).mapInArrow(bound, "bound double").agg(F.sum("bound")).first()[0]
    return float((documents or 0.0) + _dirichlet_bound(term_prior, topics, logs).sum())


def log_perplexity(topic_model: TopicModel, vectors: DataFrame, token_occurrences: int) -> DataFrame:
    """One row: log_likelihood (variational bound of the corpus), log_perplexity and token_occurrences.

    ``token_occurrences`` is the total of all count vectors; the perplexity is the negated bound per
    token.
    """
    spark: SparkSession = vectors.sparkSession
    ll = log_likelihood(topic_model, vectors)
    perplexity = -ll / token_occurrences if token_occurrences else float("nan")
    return spark.createDataFrame(
        [(ll, perplexity, int(token_occurrences))],
        "log_likelihood double, log_perplexity double, token_occurrences bigint",
    )
