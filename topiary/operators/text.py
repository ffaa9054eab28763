"""Text operators as ``DataFrame -> DataFrame`` transforms, for chaining with ``df.transform``.

Each adds or replaces one column using the expressions of :mod:`topiary.functions`; none shuffles.

    docs.transform(strip_numbers).transform(lowercase).transform(tokenize_words)
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame

from topiary.functions import text as tx
from topiary.functions.markup import render_wikitext
from topiary.functions.stemming import stem_tokens as stem_tokens_column
from topiary.operators import terms as tm


def strip_numbers(df: DataFrame, text_col: str = "text", output_col: str | None = None) -> DataFrame:
    """Delete numbers (digit runs, their '.'/',' groups and trailing white space)."""
    return df.withColumn(output_col or text_col, tx.strip_numbers(text_col))


def lowercase(df: DataFrame, text_col: str = "text", output_col: str | None = None) -> DataFrame:
    """Lower-case with the Unicode default mapping, independently of any locale."""
    return df.withColumn(output_col or text_col, tx.lowercase(text_col))


def tokenize_words(df: DataFrame, text_col: str = "text", output_col: str = "tokens") -> DataFrame:
    """Add the text's UAX #29 word segments (letters, digits or ideographs; at most 255 characters)."""
    return df.withColumn(output_col, tx.tokenize(text_col))


def stem_tokens(df: DataFrame, tokens_col: str = "tokens", output_col: str = "stems") -> DataFrame:
    """Add the Porter stems of a token array, in order with repeats."""
    return df.withColumn(output_col, stem_tokens_column(tokens_col))


def normalize_text(df: DataFrame, text_col: str = "text", output_col: str | None = None) -> DataFrame:
    """Replace text by its space-joined stems (numbers stripped, lower-cased, segmented, stemmed)."""
    return tm.normalize_text(df, text_col, output_col or text_col)


def split_whitespace(df: DataFrame, text_col: str = "text", output_col: str = "words") -> DataFrame:
    """Add the lower-cased text split at runs of ASCII white space (empty strings dropped)."""
    return df.withColumn(output_col, tx.split_whitespace(text_col))


def wikitext_to_text(df: DataFrame, text_col: str = "text", output_col: str | None = None, wrap_col: int | None = None) -> DataFrame:
    """Render wiki markup to plain text, optionally wrapped to ``wrap_col`` columns."""
    return df.withColumn(output_col or text_col, render_wikitext(text_col, wrap_col=wrap_col))


def token_pipeline(stop_words: list[str] | None = None, text_col: str = "text") -> Pipeline:
    """The reusable two-stage word step: whitespace split (``words``), then stop words removed (``filtered``).

    Without a list, Spark's default English stop words are used. Lower-casing runs as a SQL stage
    first so that it never depends on the JVM locale.
    """
    words = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, lower(`{text_col}`) AS _lower FROM __THIS__"),
            RegexTokenizer(inputCol="_lower", outputCol="words", pattern=tx.ASCII_WHITESPACE, toLowercase=False),
            StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=words, caseSensitive=True),
        ]
    )


def write_plain_text(articles: DataFrame, path: str, wrap_col: int = 80, text_col: str = "text", fmt: str = "json") -> None:
    """Write articles as readable plain text wrapped at ``wrap_col`` columns, one record per article."""
    rendered = wikitext_to_text(articles, text_col, wrap_col=wrap_col)
    rendered.write.mode("overwrite").format(fmt).save(path)
