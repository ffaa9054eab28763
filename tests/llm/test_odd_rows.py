"""Every operator gives nulls, empty texts, repeats and clashing columns a defined result, and empty tables none."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topiary.llm import bpe, language_id, language_model, line_dedup, mixing, near_duplicates, quality_model, quality_rules, url_filter, vector_search

PROSE = "the cat and the dog went to the sea with a boat and it was the best of days"
GERMAN = "der hund und die katze gehen nicht mit dem boot auf das meer und das ist gut"
# Made-up rows: empty and white-space texts, a repeated row, an equal text, a very long one and odd characters.
ROWS = [
    (1, PROSE, "en", "a"),
    (2, None, "en", None),
    (3, "", None, "a"),
    (4, " \n\t ", "de", "b"),
    (5, GERMAN, "de", "b"),
    (5, GERMAN, "de", "b"),
    (6, PROSE, "en", "b"),
    (7, "word " * 60_000, "en", "a"),
    (8, "日本語 \U0001f600 \x00 123", None, "c"),
]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    clashing = ("id", "key", "line", "block", "bucket", "n_tokens", "copies", "component", "score", "_label")
    return table.withColumns({c: F.lit("other") for c in clashing})


LANGUAGES = language_id.LanguageModel(["en"], np.zeros(1), {}, [{}, {}, {}, {}])
QUALITY = quality_model.fit(np.tile(np.arange(50.0)[:, None] % 7, 12), (np.arange(50) % 7 > 3).astype(float))
OPERATORS = {
    "rules": quality_rules.apply_rules,
    "languages": lambda d: language_id.predict(d, LANGUAGES),
    "lines": line_dedup.remove_repeated_lines,
    "duplicates": near_duplicates.near_duplicates,
    "likelihood": lambda d: language_model.score_texts(d, F.col("doc_id") != 6),
    "tokens": lambda d: bpe.encode_documents(d, bpe.load_vocabulary(VOCABULARY)),
    "quality": lambda d: quality_model.score(d, QUALITY),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row_and_none_for_an_empty_table(docs, name):
    run = OPERATORS[name]
    assert sorted(r["doc_id"] for r in run(docs).collect()) == [r[0] for r in ROWS]
    assert run(docs.where("false")).collect() == []


def test_groups_and_lines(docs):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 1, 7: 7, 8: 8}
    texts = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert (texts[1], texts[2], texts[4], texts[6]) == (PROSE, None, " \n\t ", "")


def test_bands_miss_few_pairs_at_every_threshold():
    assert near_duplicates.bands_and_rows(85) == (32, 8)
    for percent in range(4, 101):
        bands, rows = near_duplicates.bands_and_rows(percent)
        assert bands * rows <= 256 and (1 - (percent / 100) ** rows) ** bands <= 0.00004


def test_short_lines_that_differ_slightly_are_repeats(spark):
    lines = ["Page 3 of 12", "Page 4 of 12", "Home | News | Contact us", "Home / News / Contact us", "Yes", "Yet", "Page 31 of 12", "Rome / News / Contact as"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    found = {r["doc_id"] for r in line_dedup.remove_repeated_lines(table).where("removed_lines = 1").collect()}
    assert found == {1, 3, 6, 7}


def test_texts_of_very_many_lines_and_columns_named_like_marks(spark):
    # Made-up lines of which no two are alike.
    many = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40_000)), lambda i: F.md5(i.cast("string"))), "\n")
    table = spark.range(2).select(F.col("id").alias("doc_id"), many.alias("text"), F.lit(7).alias("_repeats"), F.lit(8).alias("n"))
    found = line_dedup.remove_repeated_lines(table).select("doc_id", F.length("text"), "removed_lines", "_repeats", "n").collect()
    assert sorted(map(tuple, found)) == [(0, 40_000 * 33 - 1, 0, 7, 8), (1, 0, 40_000, 7, 8)]


def test_lines_with_one_signature_do_not_meet_in_one_group(spark):
    # Made-up log lines: one length and one first third.
    texts = spark.range(3000).select(F.format_string("2020-01-01 service started on node %020d", F.col("id") * 7_919_000_033).alias("text"))
    met = line_dedup.meetings(texts, 2, 12)
    assert "FlatMapGroups" not in met._jdf.queryExecution().toString()
    assert met.select("a").distinct().count() == 2999


def test_languages(docs):
    model = language_id.train(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(docs, model).collect()}
    assert (found[1], found[2], found[3], found[4], found[5]) == ("en", "und", "und", "und", "de")


def test_mixture_leaves_out_texts_without_words(docs):
    mixed = mixing.mix_sources(docs, ["lang", "source"], temperature=1, max_epochs=1)
    assert {r["doc_id"] for r in mixed.collect()} == {1, 5, 6, 7, 8}
    assert mixing.mix_sources(docs.where("false"), ["lang", "source"]).collect() == []


def test_mixture_keeps_columns_named_like_its_own(spark, docs):
    names = ["_epochs", "_id", "_key", "_level0", "_bucket", "_rest", "_cut", "_last", "_own1", "_n"]
    clashing = docs.withColumns({c: F.lit(c) for c in names})
    mixed = mixing.mix_sources(clashing, ["lang", "source"], temperature=1, max_epochs=1)
    assert {r["doc_id"] for r in mixed.collect()} == {1, 5, 6, 7, 8}
    assert {tuple(r) for r in mixed.select(*names).collect()} == {tuple(names)}


def test_mixture_is_planned_without_the_steps_before_it(docs):
    mixed = mixing.mix_sources(docs, ["lang", "source"])
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "InMemoryTableScan" not in plan


def test_quality_without_labels_is_even(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    for known in (labels, labels.where("false")):
        model = quality_model.train(docs, known)
        assert {r["score"] for r in quality_model.score(docs, model).collect()} == {0.5}
    assert quality_model.score(docs.where("false"), quality_model.train(docs.where("false"), labels)).collect() == []


def test_unlisted_languages_keep_their_share_at_every_size(spark):
    targets = {("en",): 5.0, ("de",): 2.0, ("fr",): 2.0, ("es",): 1.0}
    tokens = {"en": 35, "de": 10, "fr": 10, "es": 10, "": 35}
    for scale in (1, 1_000_000):
        leaves = spark.createDataFrame([(k, n * scale) for k, n in tokens.items()], "_level0 string, _tokens bigint")

        def shares(**options):
            rows = mixing.leaf_budgets(leaves, ["_level0"], options.pop("weights", targets), None, 4, 0.5, **options).collect()
            return {r["_level0"]: round(r["_budget"] / scale, 6) for r in rows}

        assert shares() == {"en": 32.5, "de": 13, "fr": 13, "es": 6.5, "": 35}
        assert shares(unlisted_share=0.1) == {"en": 45, "de": 18, "fr": 18, "es": 9, "": 10}
        assert shares(weights={("",): 0.0})[""] == 0


def test_mixture_keeps_a_large_part_without_a_language(spark):
    rows = [(i, "one two three four five", None if i % 3 == 0 else "en" if i % 3 == 1 else "de") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = mixing.mix_sources(docs, ["lang"], {("en",): 1.0, ("de",): 1.0}).groupBy("lang").agg(F.sum("copies").alias("n")).collect()
    assert all(abs(r["n"] - 1000) <= 1 for r in found) and len(found) == 3


def test_urls(spark):
    rules = (url_filter.Rule("example.org", "/a", "block"), url_filter.Rule("org", "/", "allow"))
    urls = [None, "", "no scheme", "http://X.Example.org/abc?q", "http://example.org", "http://example.org/b", "http://casino.test/", "http://casino.test/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit("other"))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        0: (None, "allow"), 1: (None, "allow"), 2: (None, "allow"), 3: ("example.org/a", "block"),
        4: (None, "allow"), 5: ("org/", "allow"), 6: (None, "block"), 7: (None, "block"),
    }
    assert url_filter.judge_urls(pages.where("false"), rules).collect() == []


def test_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [None, 1.0]), (4, None), (5, [float("nan"), 1.0]), (6, [-1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = table.select("vec_id", vector_search.integer_vector(F.col("embedding")).alias("vector"))
    found = vector_search.search(vectors, vectors.where("vec_id in (0, 4)"), k=5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 65536), (0, 2, 2, 65536), (0, 3, 6, -65536)]
    assert vector_search.search(vectors.where("false"), vectors).collect() == []


def test_pipeline_keeps_whole_rows_with_a_language(spark, docs):
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    rows = sorted((r["doc_id"], r["source"], r["key"]) for r in found.where("doc_id in (2, 3, 4, 5, 6)").collect())
    assert rows == [(5, "b", "other"), (5, "b", "other"), (6, "b", "other")]
    assert corpus_pipeline.identify_language(spark, docs.where("false"), "").collect() == []


def test_pipeline_keeps_documents_when_none_has_a_language(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert found.columns == docs.columns
    assert sorted((r["doc_id"], r["lang"]) for r in found.collect()) == [(i, None) for i in (1, 5, 5, 6, 7, 8)]


def test_signs_are_no_letters_and_unlabelled_tables_have_no_language(spark):
    texts = spark.createDataFrame([(1, "½ ² ①"), (2, "x² und ½"), (3, None)], "doc_id int, text string").withColumn("lang", F.lit("de"))
    model = language_id.train(texts)
    assert [r["lang_pred"] for r in language_id.predict(texts, model).orderBy("doc_id").collect()] == ["und", "de", "und"]
    none = language_id.train(texts.where("false"))
    assert {(r["lang_pred"], r["score"]) for r in language_id.predict(texts, none).collect()} == {("und", 0.0)}


def test_all_stages_of_the_pipeline_on_odd_rows(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, "").checkpoint()
    rows = kept.collect()
    assert {r["doc_id"] for r in rows} <= {1, 5, 7, 8} and rows
