"""From a raw corpus to training tokens: five stages, each over all that the one before it kept.

``run`` applies the stages to the table ``documents``; each result is written as Parquet in the session's
checkpoint folder and read again, so a lost executor never costs more than the stage that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiary.llm import bpe, language_id, line_dedup, mixing, near_duplicates
from topiary.llm.jobs import MIXTURE, by_length
from topiary.session import work_path
from topiary.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the language found in the text.

    If no document has a language to learn from, all with letters are kept, and ``lang`` stays null.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = lettered.where(F.col("lang").isNotNull())
    if labelled.isEmpty():
        return lettered
    found = language_id.with_language(docs, language_id.train(labelled), output_col="_found").where(F.col("_found.lang_pred") != language_id.UNDETERMINED)
    return found.select(*[F.col("_found.lang_pred" if c == "lang" else c).alias(c) for c in docs.columns])


def remove_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every line only where it first occurs; documents that consist of repeated lines go."""
    kept = line_dedup.remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return _with_length(kept.select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring text lengths, languages and sources to their target weights; a document may come several times."""
    mixed = mixing.mix_sources(by_length(docs), ["domain", "lang", "source"], MIXTURE, temperature=0.8)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mixture."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_documents(docs, vocabulary)


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the column ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
