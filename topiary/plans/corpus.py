"""Preparing a corpus for topic modelling: terms, vocabulary, count vectors and statistics.

:func:`prepare_corpus` is the preparation half of every topic job. It computes the terms of each
document once and persists them, because three consumers read them (vocabulary counting, the long
vector table and the sparse vectors). The vocabulary (at most ``vocab_size`` rows) is checkpointed
to the shared checkpoint folder and collected once as the term list the vectoriser needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiary.operators import topics as tp
from topiary.operators.terms import document_terms, stop_word_list
from topiary.operators.vocabulary import (
    DEFAULT_VOCAB_SIZE,
    build_vocabulary,
    count_vectors,
    count_vectors_long,
)
from topiary.session import checkpoint_root


@dataclass
class PreparedCorpus:
    """Everything the topic model and the corpus reports need."""

    docs: DataFrame  # documents with non-null text: (doc_id, text, ...)
    terms: DataFrame  # (doc_id, terms array<string>), persisted
    vocabulary: DataFrame  # (term_id, term, term_count), checkpointed
    vocabulary_terms: list[str]
    vectors: DataFrame  # (doc_id, features)
    corpus_size: int
    layout: DataFrame | None = None  # the vectors as training wants them, persisted; see keep_vectors

    def vectors_long(self) -> DataFrame:
        """One row per nonzero vector entry; none without a vocabulary."""
        if not self.vocabulary_terms:
            return self.terms.select("doc_id", F.lit(0).alias("term_id"), F.lit(0).cast("bigint").alias("tf")).limit(0)
        return count_vectors_long(self.vectors)

    def stats(self) -> DataFrame:
        """One row: corpus_size, vocab_size, nonzero_entries, token_occurrences.

        Computed from the sparse vectors with Spark ML's ``Summarizer``: per-term nonzero counts and
        sums are aggregated partially in each task (buffers of vocabulary size) and then summed, so
        no (document, term) pair is shuffled.
        """
        zero = F.lit(0).cast("bigint")
        if not self.vocabulary_terms:
            totals = self.docs.sparkSession.range(1).select(zero.alias("n"), zero.alias("t"))
        else:
            summary = (self.vectors if self.layout is None else self.layout).select(
                Summarizer.metrics("numNonZeros", "sum").summary(F.col("features")).alias("s")
            )
            totals = summary.select(
                F.aggregate(vector_to_array("s.numNonZeros"), F.lit(0.0), lambda a, x: a + x).alias("n"),
                F.aggregate(vector_to_array("s.sum"), F.lit(0.0), lambda a, x: a + x).alias("t"),
            )
        return totals.select(
            F.lit(self.corpus_size).cast("bigint").alias("corpus_size"),
            F.lit(len(self.vocabulary_terms)).cast("bigint").alias("vocab_size"),
            F.round("n").cast("bigint").alias("nonzero_entries"),
            F.round("t").cast("bigint").alias("token_occurrences"),
        )

    def keep_vectors(self) -> None:
        """Lay the vectors out for training and keep them, for jobs that train or count more than once."""
        parts = tp.training_partitions(self.corpus_size)
        self.layout = tp.training_layout(self.vectors, parts).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.terms.unpersist()
        if self.layout is not None:
            self.layout.unpersist()


def prepare_corpus(
    docs: DataFrame,
    stop_words: DataFrame | list[str],
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
    require_vocabulary: bool = True,
) -> PreparedCorpus:
    """Terms, vocabulary and count vectors of the documents with non-null text."""
    stops = stop_words if isinstance(stop_words, list) else stop_word_list(stop_words)
    if stops is None:
        stops = stop_words
    with_text = docs.where(F.col(text_col).isNotNull())
    terms = document_terms(with_text, stops, id_col=id_col, text_col=text_col)
    if id_col != "doc_id":
        terms = terms.withColumnRenamed(id_col, "doc_id")
    corpus = corpus_of_terms(terms.persist(StorageLevel.MEMORY_AND_DISK), vocab_size, with_text)
    if require_vocabulary and not corpus.vocabulary_terms:
        corpus.release()
        what = "no document has text" if corpus.corpus_size == 0 else "no document has a term"
        raise ValueError(f"cannot train on this corpus: {what}")
    return corpus


def corpus_of_terms(terms: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE, docs: DataFrame | None = None) -> PreparedCorpus:
    """Vocabulary and count vectors of documents whose ``terms`` are known; persist them, as they are read several times."""
    corpus_size = terms.count()
    # The vocabulary is checkpointed (it is small): reports built on it stay valid, and cheap, after
    # the terms are released.
    checkpoint_root(terms.sparkSession)
    vocabulary = build_vocabulary(terms, vocab_size).checkpoint(eager=True)
    vocabulary_terms = [r.term for r in vocabulary.select("term_id", "term").orderBy("term_id").collect()]
    vectors = count_vectors(terms, vocabulary_terms) if vocabulary_terms else terms.withColumn("features", F.lit(None))
    return PreparedCorpus(
        docs=terms if docs is None else docs,
        terms=terms,
        vocabulary=vocabulary,
        vocabulary_terms=vocabulary_terms,
        vectors=vectors.select("doc_id", "features"),
        corpus_size=corpus_size,
    )


def train_topics(
    corpus: PreparedCorpus,
    k: int = tp.DEFAULT_K,
    max_iter: int = tp.DEFAULT_MAX_ITER,
    seed: int = tp.DEFAULT_SEED,
    num_partitions: int | None = None,
) -> tp.TopicModel:
    ready = corpus.layout is not None and num_partitions is None
    return tp.fit_lda(
        corpus.layout if ready else corpus.vectors,
        corpus.vocabulary,
        corpus.corpus_size,
        k=k,
        max_iter=max_iter,
        seed=seed,
        num_partitions=num_partitions,
        laid_out=ready,
    )
