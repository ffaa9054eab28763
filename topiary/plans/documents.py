"""Jobs over a plain-text document table (``doc_id, text, lang, ...``) and a stop-word table.

Every job takes the Spark session and the folder holding the tables, reads what it needs (pruned to
the columns it uses) and returns a lazy DataFrame, except where a job must train a model or write
tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiary.functions import text as tx
from topiary.functions.stemming import stem_tokens as stem_tokens_col
from topiary.operators import sketches, topics as tp
from topiary.operators import terms as tm
from topiary.operators import text as text_ops
from topiary.operators import vocabulary as vb
from topiary.operators.topics_em import fit_lda_em as train_em
from topiary.plans.corpus import PreparedCorpus, prepare_corpus, train_topics
from topiary.session import work_path
from topiary.sources.tables import read_documents, read_stop_words

# ---------------------------------------------------------------------------------------------
# Text transforms: one output row per input row, no shuffle.


def strip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with numbers (digit groups and trailing white space) deleted."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", tx.strip_numbers("text").alias("text"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document lower-cased with the locale-independent Unicode mapping."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", tx.lowercase("text").alias("text"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word segments (UAX #29), case kept."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", tx.tokenize("text").alias("tokens"))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lower-cased words replaced by their Porter stems, order and repeats kept."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", stem_tokens_col(tx.tokenize(tx.lowercase("text"))).alias("stems"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as one space-joined string of stems (numbers removed, lower-cased)."""
    docs = read_documents(spark, data_dir)
    return tm.normalize_text(docs, "text", "text").select("doc_id", "text")


def split_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document lower-cased and split at ASCII white space."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", tx.split_whitespace("text").alias("words"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's whitespace words minus the stop words, order and repeats kept."""
    docs = read_documents(spark, data_dir).select("doc_id", tx.split_whitespace("text").alias("words"))
    out = tm.remove_stop_words(docs, "words", "filtered", read_stop_words(spark, data_dir), id_col="doc_id")
    return out.select("doc_id", "filtered")


def split_and_filter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply the two-stage word step; both word lists per document with text."""
    docs = read_documents(spark, data_dir).where(F.col("text").isNotNull())
    stops = tm.stop_word_list(read_stop_words(spark, data_dir))
    if stops is None:
        words = text_ops.split_whitespace(docs)
        filtered = tm.remove_stop_words(words, "words", "filtered", read_stop_words(spark, data_dir), id_col="doc_id")
        return filtered.select("doc_id", "words", "filtered")
    model = text_ops.token_pipeline(stops).fit(docs)
    return model.transform(docs).select("doc_id", "words", "filtered")


def normalize_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word table cleaned into the exact set of words the stop-word step removes."""
    return tm.normalize_stop_words(read_stop_words(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Term statistics: one shuffle on the term (or document and term), with partial aggregation.


def _terms(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    docs = read_documents(spark, data_dir, ["doc_id", "text", *keep])
    return tm.document_terms(docs, read_stop_words(spark, data_dir), keep=keep)


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word with its Porter stem, occurrences and containing documents."""
    return tm.stem_dictionary(read_documents(spark, data_dir))


def distinct_doc_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's distinct terms in order of first appearance."""
    return _terms(spark, data_dir).select("doc_id", tm.distinct_terms_in_order("terms").alias("terms"))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term with its occurrences and document count, before any vocabulary cut."""
    return tm.term_statistics(_terms(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20,000 most frequent terms numbered from 0, ties by term."""
    return vb.build_vocabulary(_terms(spark, data_dir))


def _vocabulary_corpus(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> PreparedCorpus:
    """Terms computed once and persisted, with the vocabulary; for jobs that need both."""
    docs = read_documents(spark, data_dir, ["doc_id", "text", *keep])
    return prepare_corpus(docs, read_stop_words(spark, data_dir), require_vocabulary=False)


def _materialised(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result under the shared checkpoint folder and return the written table."""
    out = work_path(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form raw term counts of vocabulary terms per document."""
    corpus = _vocabulary_corpus(spark, data_dir)
    out = _materialised(spark, corpus.vectors_long(), "count-vectors")
    corpus.release()
    return out


def count_nonzero_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stored count-vector entries: distinct (document, vocabulary term) pairs."""
    corpus = _vocabulary_corpus(spark, data_dir)
    n = corpus.stats().collect()[0].nonzero_entries
    corpus.release()
    return spark.createDataFrame([(n,)], "nonzero_entries bigint")


def assign_doc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0..N-1 indexes of the documents with text, in doc_id order."""
    docs = read_documents(spark, data_dir, balance=False).where(F.col("text").isNotNull())
    return vb.assign_doc_index(docs)


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents have text (empty ones included)."""
    return vb.count_documents(read_documents(spark, data_dir, balance=False))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, vocabulary size, stored vector entries and vocabulary-term occurrences."""
    corpus = _vocabulary_corpus(spark, data_dir)
    row = corpus.stats().collect()[0]
    corpus.release()
    return spark.createDataFrame([tuple(row)], "corpus_size bigint, vocab_size bigint, nonzero_entries bigint, token_occurrences bigint")


def corpus_stats_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: documents, term occurrences and distinct terms (null lang is its own group)."""
    # A null among the terms stands for the document itself, so one count of terms answers all three.
    terms = _terms(spark, data_dir, keep=("lang",)).select("lang", F.array_append("terms", F.lit(None)).alias("terms"))
    counts = tm.term_statistics(terms, by=("lang",), keep_null=True)
    is_term = F.col("term").isNotNull()
    return counts.groupBy("lang").agg(
        F.sum(F.when(~is_term, F.col("doc_count"))).alias("documents"),
        F.sum(F.when(is_term, F.col("term_count")).otherwise(0)).alias("term_occurrences"),
        F.count_if(is_term).alias("distinct_terms"),
    )


def top_terms_per_language(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent terms of each language.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle, so a language holding
    most of the corpus never sends more than ``n`` rows per task to its partition.
    """
    terms = _terms(spark, data_dir, keep=("lang",))
    counts = (
        tm.explode_terms(terms, keep=("lang",))
        .groupBy("lang", "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )
    w = Window.partitionBy("lang").orderBy(F.col("term_count").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("lang", F.col("rank").cast("int"), "term", F.col("term_count").cast("bigint"))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms that set each document apart from the rest of the corpus."""
    return tm.document_keywords(_terms(spark, data_dir))


def empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with text but no vocabulary term, with how many terms of any kind they have."""
    corpus = _vocabulary_corpus(spark, data_dir)
    rows = vb.count_vectors(corpus.terms, corpus.vocabulary_terms) if corpus.vocabulary_terms else corpus.terms
    known = F.size(F.unwrap_udt("features")["indices"]) if corpus.vocabulary_terms else F.lit(0)
    empty = rows.where(known == 0).select("doc_id", F.size("terms").cast("bigint").alias("term_occurrences"))
    out = _materialised(spark, empty, "empty-documents")
    corpus.release()
    return out


# ---------------------------------------------------------------------------------------------
# Preparation and topic models.


def _prepared(spark: SparkSession, data_dir: str) -> PreparedCorpus:
    return prepare_corpus(read_documents(spark, data_dir), read_stop_words(spark, data_dir))


def preprocess_documents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the vocabulary and long-form vector tables; return the corpus totals.

    Tables go to ``output_dir`` (default: a fresh folder under the shared checkpoint folder), as
    ``vocabulary`` and ``vectors``. The totals are computed from the written tables.
    """
    corpus = _vocabulary_corpus(spark, data_dir)
    out = output_dir or work_path(spark, "preprocess-documents")
    corpus.vocabulary.write.mode("overwrite").parquet(f"{out}/vocabulary")
    corpus.vectors_long().write.mode("overwrite").parquet(f"{out}/vectors")
    corpus_size = corpus.corpus_size
    corpus.release()
    vocabulary = spark.read.parquet(f"{out}/vocabulary")
    vectors = spark.read.parquet(f"{out}/vectors")
    totals = vectors.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("tf"), F.lit(0)).alias("t")).collect()[0]
    row = (corpus_size, vocabulary.count(), totals.n, totals.t)
    return spark.createDataFrame([row], "corpus_size bigint, vocab_size bigint, nonzero_entries bigint, token_occurrences bigint")


def _trained(spark: SparkSession, data_dir: str, k: int = tp.DEFAULT_K):
    corpus = _prepared(spark, data_dir)
    model = train_topics(corpus, k=k)
    return corpus, model


def topic_model_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topics of the document table, each with its ten heaviest stem terms."""
    corpus, model = _trained(spark, data_dir)
    topics = tp.describe_topics(model).select("topic", "rank", "term", "weight")
    corpus.release()
    return topics


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic report with term ids: ten heaviest terms per topic."""
    corpus, model = _trained(spark, data_dir)
    out = tp.describe_topics(model)
    corpus.release()
    return out


def fit_lda_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full topic-term distributions of the online model."""
    corpus, model = _trained(spark, data_dir)
    out = tp.topic_term_distributions(model)
    corpus.release()
    return out


def fit_lda_em(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Full topic-term distributions by expectation-maximisation.

    Every iteration is stored in ``state_dir`` (default: a fresh folder under the shared checkpoint folder); calling
    the job again with the same folder goes on where a stopped run ended.
    """
    corpus = _prepared(spark, data_dir)
    out = train_em(corpus.vectors, corpus.vocabulary, corpus.corpus_size, state_dir or work_path(spark, "lda-em"))
    corpus.release()
    return out


def _scored(spark: SparkSession, data_dir: str, report, name: str) -> DataFrame:
    """Train, apply ``report(model, vectors)``, store the result and release the cached corpus."""
    corpus, model = _trained(spark, data_dir)
    out = _materialised(spark, report(model, corpus.vectors), name)
    corpus.release()
    return out


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's mixture over the ten topics."""
    return _scored(spark, data_dir, tp.document_topics, "document-topics")


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely topic of each document that has a vocabulary term."""
    return _scored(spark, data_dir, tp.dominant_topic, "dominant-topic")


def topic_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents each topic dominates."""
    return _scored(spark, data_dir, tp.topic_document_counts, "topic-document-counts")


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each topic's ten heaviest terms occur in the same documents, to tell topics from noise."""
    return _scored(spark, data_dir, tp.topic_coherence, "topic-coherence")


def lda_log_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variational likelihood bound and per-token perplexity of the model on its own corpus."""
    corpus, model = _trained(spark, data_dir)
    tokens = corpus.vectors_long().agg(F.coalesce(F.sum("tf"), F.lit(0)).alias("n")).collect()[0].n
    out = tp.log_perplexity(model, corpus.vectors, int(tokens))
    corpus.release()
    return out


def lda_topic_count_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """Perplexity and each topic's heaviest term for several topic counts on the same vectors."""
    corpus = _prepared(spark, data_dir)
    corpus.keep_vectors()
    tokens = corpus.stats().first()["token_occurrences"]
    rows = []
    for k in ks:
        model = train_topics(corpus, k=k)
        ll = tp.log_likelihood(model, corpus.layout)
        heads = tp.describe_topics(model, 1).orderBy("topic").collect()
        rows.append((k, -ll / tokens if tokens else float("nan"), [r.term for r in heads]))
    corpus.release()
    return spark.createDataFrame(rows, "k int, log_perplexity double, top_terms array<string>")


# ---------------------------------------------------------------------------------------------
# Bounded-memory estimates.


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 100 most frequent terms in one bounded-memory pass."""
    return sketches.approx_top_terms(_terms(spark, data_dir), 100)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different terms."""
    return sketches.approx_distinct_terms(_terms(spark, data_dir))


def approx_doc_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of document length in terms."""
    return sketches.approx_length_quantiles(_terms(spark, data_dir))
