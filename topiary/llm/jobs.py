"""The operators applied to whole tables: each job takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiary.llm import bpe, language_id, language_model, line_dedup, mixing, near_duplicates, quality_model, quality_rules, token_counts, url_filter, vector_search
from topiary.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.apply_rules(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def encode_and_decode(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``vocabulary_path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = bpe.load_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode_documents(_documents(spark, data_dir), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def count_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    pieces = token_counts.load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = token_counts.count_tokens(_documents(spark, data_dir), pieces)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _remainder(divisor: int) -> Column:
    """A stable split of documents: the checksum of the id's digits, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = _documents(spark, data_dir)
    model = language_id.train(docs.where(_remainder(4) != 2))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules above, and where none fits, by the words in its host name."""
    return url_filter.judge_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of the four fifths that are not held out."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    model = quality_model.train(docs.where(_remainder(5) != 0), labels)
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other embeddings with the largest inner product, for every fiftieth embedding."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = table.select("vec_id", vector_search.integer_vector(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85; one of each group is kept."""
    found = near_duplicates.near_duplicates(_documents(spark, data_dir), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model of word triples from the six sevenths that are not held out."""
    scored = language_model.score_texts(_documents(spark, data_dir), _remainder(7) != 2)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one exactly or within two edits."""
    return line_dedup.remove_repeated_lines(_documents(spark, data_dir)).select("doc_id", "text", "removed_lines")


#: Target weights of long and short texts, and of the languages among each.
MIXTURE = {("long",): 3.0, ("short",): 1.0} | {
    (size, lang): weight for size in ("long", "short") for lang, weight in {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}.items()
}


def by_length(docs: DataFrame) -> DataFrame:
    """Add the domain of a text: ``long`` from 1,000 characters on, else ``short``."""
    return docs.withColumn("domain", F.when(F.length("text") >= 1000, "long").otherwise("short"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training mixture of the corpus's own size uses, and how often."""
    docs = by_length(_documents(spark, data_dir))
    return mixing.mix_sources(docs, ["domain", "lang", "source"], MIXTURE).select("doc_id", "domain", "lang", "source", "n_tokens", "copies")
