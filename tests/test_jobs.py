"""Laws of the model-based and table-writing jobs, on the smallest tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from topiary.operators.terms import normalize_stop_words
from topiary.plans import documents, wiki


def _stop_set(spark, folder):
    return {r.word for r in normalize_stop_words(spark.read.parquet(f"{folder}/stop_words.parquet")).collect()}


def _check_report(rows, vocabulary=None, stop_words=frozenset()):
    assert len(rows) == 100
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r.topic].append(r)
    assert sorted(by_topic) == list(range(10))
    for group in by_topic.values():
        group.sort(key=lambda r: r.rank)
        assert [r.rank for r in group] == list(range(10))
        weights = [r.weight for r in group]
        assert all(w > 0 for w in weights) and all(a >= b for a, b in zip(weights, weights[1:]))
        assert sum(weights) <= 1 + 1e-9
        for r in group:
            assert r.term not in stop_words
            if vocabulary is not None:
                assert r.term in vocabulary


def test_topic_model_documents_is_reproducible(spark, sf0001):
    first = documents.topic_model_documents(spark, sf0001).collect()
    vocabulary = {r.term for r in documents.build_vocabulary(spark, sf0001).collect()}
    _check_report(first, vocabulary, _stop_set(spark, sf0001))
    again = documents.topic_model_documents(spark, sf0001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


@pytest.mark.parametrize("job", [wiki.topic_model_wiki_pages, wiki.topic_model_dump, wiki.topic_model_snapshot])
def test_wiki_topic_reports(spark, sf0001, job):
    _check_report(job(spark, sf0001).collect(), stop_words=_stop_set(spark, sf0001))


def test_full_distributions_sum_to_one(spark, sf0001):
    for job in (documents.fit_lda_online, documents.fit_lda_em):
        rows = job(spark, sf0001).collect()
        sums = defaultdict(float)
        for r in rows:
            assert r.weight > 0
            sums[r.topic] += r.weight
        assert sorted(sums) == list(range(10))
        assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_document_mixtures(spark, sf0001):
    mixtures = defaultdict(list)
    for r in documents.document_topics(spark, sf0001).collect():
        mixtures[r.doc_id].append(r.weight)
    assert len(mixtures) == documents.count_documents(spark, sf0001).collect()[0].corpus_size
    for ws in mixtures.values():
        assert len(ws) == 10 and all(0 <= w <= 1 for w in ws)
        assert abs(sum(ws) - 1) < 1e-6 or all(w == 0 for w in ws)
    dominant = documents.dominant_topic(spark, sf0001).collect()
    assert all(0.1 <= r.weight <= 1 for r in dominant)
    counts = documents.topic_document_counts(spark, sf0001).collect()
    assert sorted(r.topic for r in counts) == list(range(10))
    assert sum(r.documents for r in counts) == len(dominant)


def test_perplexity_and_sweep(spark, sf0001):
    row = documents.lda_log_perplexity(spark, sf0001).collect()[0]
    assert row.log_likelihood < 0 < row.log_perplexity
    assert abs(row.log_perplexity * row.token_occurrences + row.log_likelihood) <= 1e-9 * abs(row.log_likelihood)
    sweep = {r.k: r for r in documents.lda_topic_count_sweep(spark, sf0001).collect()}
    assert sorted(sweep) == [5, 10, 20]
    assert all(len(r.top_terms) == r.k and r.log_perplexity > 0 for r in sweep.values())


def test_preprocess_writes_consistent_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "prep")
    stats = documents.preprocess_documents(spark, sf0001, out).collect()[0]
    vectors = spark.read.parquet(f"{out}/vectors")
    totals = vectors.agg(F.count(F.lit(1)).alias("n"), F.sum("tf").alias("t")).collect()[0]
    assert (totals.n, totals.t) == (stats.nonzero_entries, stats.token_occurrences)
    assert spark.read.parquet(f"{out}/vocabulary").count() == stats.vocab_size <= 20_000
    assert stats == documents.corpus_stats(spark, sf0001).collect()[0]


def test_export_plain_text_wraps(spark, sf0001, tmp_path):
    rows = wiki.export_plain_text(spark, sf0001, str(tmp_path / "plain")).collect()
    assert len(rows) == wiki.drop_null_text(spark, sf0001).count()
    for r in rows:
        for line in r.text.split("\n"):
            assert len(line) <= 79 or " " not in line


def test_topic_report_from_dump_files(spark, tmp_path, capsys):
    from topiary.__main__ import main

    # Made up for the test: pages drawn from two disjoint word groups, plus a redirect.
    groups = [["alpha", "bravo", "charlie", "delta"], ["kilo", "lima", "mike", "november"]]
    pages = []
    for i in range(60):
        words = " ".join(groups[i % 2][(i + j) % 4] for j in range(30))
        pages.append(f"<page><title>P{i}</title><ns>0</ns><id>{i}</id><revision><id>{i}</id><text>'''{words}''' [[{groups[i % 2][0]}]]</text></revision></page>")
    pages.append("<page><title>R</title><ns>0</ns><id>99</id><revision><id>99</id><text>#REDIRECT [[P1]]</text></revision></page>")
    path = tmp_path / "dump.xml"
    path.write_text("<mediawiki>\n" + "\n".join(pages) + "\n</mediawiki>\n")
    main([str(path), "--topics", "2", "--terms", "4", "--report-dir", str(tmp_path / "report")])
    printed = capsys.readouterr().out
    assert printed.count("Topic ") == 2
    assert "Corpus size: 60" in printed and "Vocabulary size: 8" in printed


def test_topics_ignore_how_the_table_is_stored(spark, sf0001, tmp_path):
    folder = tmp_path / "split"
    spark.read.parquet(f"{sf0001}/documents.parquet").repartition(5).write.parquet(str(folder / "documents.parquet"))
    spark.read.parquet(f"{sf0001}/stop_words.parquet").write.parquet(str(folder / "stop_words.parquet"))
    one_file = sorted(map(tuple, documents.topic_model_documents(spark, sf0001).collect()))
    five_files = sorted(map(tuple, documents.topic_model_documents(spark, str(folder)).collect()))
    assert one_file == five_files


def test_wiki_topics_ignore_how_the_table_is_stored(spark, sf0001, tmp_path):
    folder = tmp_path / "split"
    spark.read.parquet(f"{sf0001}/wiki_pages.parquet").repartition(3).write.parquet(str(folder / "wiki_pages.parquet"))
    spark.read.parquet(f"{sf0001}/stop_words.parquet").write.parquet(str(folder / "stop_words.parquet"))
    one_file = sorted(map(tuple, wiki.topic_model_wiki_pages(spark, sf0001).collect()))
    three_files = sorted(map(tuple, wiki.topic_model_wiki_pages(spark, str(folder)).collect()))
    assert one_file == three_files
