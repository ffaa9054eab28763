"""The DataFrame-level text transforms chain and agree with the column functions."""

from __future__ import annotations

from topiary.operators import text as ops


def test_transforms_chain(spark):
    # Made up for the test: a short text with a number, markup and an entity.
    df = spark.createDataFrame([(1, "The 2 '''Cats''' &amp; [[dog|dogs]] ran"), (2, None)], "doc_id bigint, text string")
    out = (
        df.transform(ops.wikitext_to_text)
        .transform(ops.strip_numbers)
        .transform(ops.lowercase)
        .transform(ops.tokenize_words)
        .transform(ops.stem_tokens)
        .transform(ops.split_whitespace)
        .orderBy("doc_id")
        .collect()
    )
    assert out[0].text == "the cats & dogs ran"
    assert list(out[0].tokens) == ["the", "cats", "dogs", "ran"]
    assert list(out[0].stems) == ["the", "cat", "dog", "ran"]
    assert list(out[0].words) == ["the", "cats", "&", "dogs", "ran"]
    assert out[1].text is None and list(out[1].tokens) == [] and out[1].words is None


def test_token_pipeline_default_list(spark):
    df = spark.createDataFrame([(1, "This is THE end of it")], "doc_id bigint, text string")
    row = ops.token_pipeline().fit(df).transform(df).collect()[0]
    assert list(row.words) == ["this", "is", "the", "end", "of", "it"]
    assert list(row.filtered) == ["end"]


def test_plain_text_sink(spark, tmp_path):
    df = spark.createDataFrame([(1, "T", "aaaa bbbb cccc dddd")], "doc_id bigint, title string, text string")
    ops.write_plain_text(df, str(tmp_path / "out"), wrap_col=10)
    assert spark.read.json(str(tmp_path / "out")).collect()[0].text == "aaaa bbbb\ncccc dddd"
