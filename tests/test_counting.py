"""Counting jobs on a small hand-built corpus and against brute force on the sf0.001 tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from topiary.operators import terms as tm
from topiary.operators import vocabulary as vb
from topiary.plans import documents
from topiary.plans.corpus import prepare_corpus


def _terms(spark):
    rows = [(10, ["apple", "apple", "pear"]), (20, ["pear", "fig"]), (30, ["kiwi"]), (40, [])]
    return spark.createDataFrame(rows, "doc_id bigint, terms array<string>")


def test_vocabulary_ties_by_term(spark):
    vocab = [tuple(r) for r in vb.build_vocabulary(_terms(spark), 3).orderBy("term_id").collect()]
    assert vocab == [(0, "apple", 2), (1, "pear", 2), (2, "fig", 1)]


def test_long_vectors_and_stats(spark):
    terms = _terms(spark)
    vocab = vb.build_vocabulary(terms, 3)
    vectors = sorted(tuple(r) for r in vb.count_vectors_long(vb.count_vectors(terms, vb.collect_vocabulary_terms(vocab))).collect())
    assert vectors == [(10, 0, 2), (10, 1, 1), (20, 1, 1), (20, 2, 1)]
    docs = terms.select("doc_id", F.lit("x").alias("text"))
    stats = vb.corpus_stats(docs, vocab, vb.count_vectors_long(vb.count_vectors(terms, vb.collect_vocabulary_terms(vocab)))).collect()[0]
    assert tuple(stats) == (4, 3, 4, 5)


def test_doc_index_is_dense_under_any_partitioning(spark):
    ids = spark.range(0, 1000, 3).select((F.col("id") * 7 % 1009).alias("doc_id"))
    for parts in (1, 4, 13):
        rows = vb.assign_doc_index(ids.repartition(parts)).collect()
        pairs = sorted((r.doc_id, r.doc_index) for r in rows)
        assert [i for _, i in pairs] == list(range(len(pairs)))


def test_term_statistics_match_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stops = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    terms = tm.document_terms(docs, stops).collect()
    occ, dfreq = Counter(), Counter()
    for r in terms:
        occ.update(r.terms)
        dfreq.update(set(r.terms))
    got = {r.term: (r.term_count, r.doc_count) for r in documents.term_statistics(spark, sf0001).collect()}
    assert got == {t: (occ[t], dfreq[t]) for t in occ}
    vocab = documents.build_vocabulary(spark, sf0001).orderBy("term_id").collect()
    expected = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0]))[:20000]
    assert [(r.term, r.term_count) for r in vocab] == expected
    assert all(a.term_count >= b.term_count for a, b in zip(vocab, vocab[1:]))


def test_corpus_laws(spark, sf0001):
    stats = documents.corpus_stats(spark, sf0001).collect()[0]
    assert stats.nonzero_entries <= stats.token_occurrences
    assert stats.corpus_size == spark.read.parquet(f"{sf0001}/documents.parquet").where("text is not null").count()
    empties = documents.empty_documents(spark, sf0001).collect()
    nonzero_docs = documents.count_vectorize(spark, sf0001).select("doc_id").distinct().count()
    assert len(empties) + nonzero_docs == stats.corpus_size


def test_prepared_vectors_equal_long_form(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stops = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    corpus = prepare_corpus(docs, stops)
    dense = {}
    for r in corpus.vectors.collect():
        for i, v in zip(r.features.indices, r.features.values):
            dense[(r.doc_id, int(i))] = int(v)
    long = {(r.doc_id, r.term_id): r.tf for r in corpus.vectors_long().collect()}
    corpus.release()
    assert dense == long


def test_language_reports(spark, sf0001):
    by_lang = {r.lang: r for r in documents.corpus_stats_by_language(spark, sf0001).collect()}
    total = documents.count_documents(spark, sf0001).collect()[0].corpus_size
    assert sum(r.documents for r in by_lang.values()) == total
    top = documents.top_terms_per_language(spark, sf0001).collect()
    for lang, group in {r.lang: [x for x in top if x.lang == r.lang] for r in top}.items():
        ranks = sorted(group, key=lambda x: x.rank)
        assert [x.rank for x in ranks] == list(range(1, len(ranks) + 1))
        assert all(a.term_count >= b.term_count for a, b in zip(ranks, ranks[1:]))


def test_summarised_stats_equal_long_form_totals(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stops = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    corpus = prepare_corpus(docs, stops)
    stats = corpus.stats().collect()[0]
    long = corpus.vectors_long().agg(F.count(F.lit(1)).alias("n"), F.sum("tf").alias("t")).collect()[0]
    corpus.release()
    assert (stats.nonzero_entries, stats.token_occurrences) == (long.n, long.t)
    assert stats.vocab_size == len(corpus.vocabulary_terms)
