"""Topic models: planted topics are recovered, results ignore input partitioning, edge cases fail clearly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiary.operators import topics as tp
from topiary.operators import vocabulary as vb


def planted_corpus(spark, partitions: int = 4):
    """400 documents of 50 tokens, each drawn from one of four disjoint 20-word vocabularies."""
    docs = spark.range(400, numPartitions=partitions).select(F.col("id").alias("doc_id"))
    tokens = F.transform(
        F.sequence(F.lit(0), F.lit(49)),
        lambda j: F.concat(
            F.expr("chr(97 + doc_id % 4)"), F.lit("x"), F.expr("chr(97)"),
            F.chr(F.lit(97) + F.pmod(F.xxhash64(F.col("doc_id"), j), F.lit(20))),
        ),
    )
    return docs.select("doc_id", tokens.alias("terms"))


def _model(spark, terms, k=4, partitions=4):
    vocab = vb.build_vocabulary(terms)
    words = vb.collect_vocabulary_terms(vocab)
    vectors = vb.count_vectors(terms, words).select("doc_id", "features")
    return tp.fit_lda(vectors, vocab, terms.count(), k=k, num_partitions=partitions), vectors


def test_planted_topics_are_recovered(spark):
    model, _ = _model(spark, planted_corpus(spark))
    rows = tp.describe_topics(model).collect()
    assert len(rows) == 40
    groups = {}
    for r in rows:
        groups.setdefault(r.topic, set()).add(r.term[0])
    assert sorted(len(g) for g in groups.values()) == [1, 1, 1, 1]
    assert {next(iter(g)) for g in groups.values()} == {"a", "b", "c", "d"}
    for t in range(4):
        ws = [r.weight for r in sorted((r for r in rows if r.topic == t), key=lambda r: r.rank)]
        assert all(w > 0 for w in ws) and all(a >= b for a, b in zip(ws, ws[1:]))


def test_same_weights_under_any_input_partitioning(spark):
    terms = planted_corpus(spark)
    first = sorted(tuple(r) for r in tp.describe_topics(_model(spark, terms)[0]).collect())
    second = sorted(tuple(r) for r in tp.describe_topics(_model(spark, terms.repartition(7))[0]).collect())
    assert first == second


def test_mixtures_sum_to_one(spark):
    model, vectors = _model(spark, planted_corpus(spark))
    for r in tp.document_topic_vectors(model, vectors).collect():
        assert abs(sum(r.weights) - 1) < 1e-6


def test_likelihood_follows_from_the_mixtures(spark, monkeypatch):
    terms = planted_corpus(spark).unionByName(spark.createDataFrame([(1000, []), (1001, ["axaa"])], "doc_id bigint, terms array<string>"))
    model, vectors = _model(spark, terms, k=3)
    expected = model.model.logLikelihood(vectors)
    # Spark's own method works out the whole topic matrix again for every document, so the report must do without it.
    monkeypatch.setattr(type(model.model), "logLikelihood", None)
    found = tp.log_perplexity(model, vectors, 20_001).first()
    assert found.log_likelihood == pytest.approx(expected, rel=1e-4)
    assert found.log_perplexity == pytest.approx(-found.log_likelihood / 20_001, rel=1e-12)
    assert np.isfinite(tp.log_likelihood(model, vectors.limit(0)))


def test_one_document_trains_and_empty_corpus_fails(spark):
    one = spark.createDataFrame([(1, ["a", "b", "a"])], "doc_id bigint, terms array<string>")
    model, _ = _model(spark, one, k=2, partitions=2)
    assert tp.mini_batch_fraction(1) == 1.0
    assert len(tp.describe_topics(model, 2).collect()) == 4
    with pytest.raises(ValueError):
        tp.mini_batch_fraction(0)
