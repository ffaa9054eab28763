"""Vocabulary, count vectors and corpus statistics.

The vocabulary is the ``vocab_size`` most frequent terms (total occurrences, not document
frequency), ties broken by the term itself so that the result never depends on partitioning. Its size
is bounded by ``vocab_size``, which is what makes it safe to broadcast and to hand to
``CountVectorizerModel`` on the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiary.operators.terms import explode_terms, term_counts
from topiary.session import checkpoint_root

DEFAULT_VOCAB_SIZE = 20_000


def build_vocabulary(terms: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE, terms_col: str = "terms") -> DataFrame:
    """``(term_id int, term, term_count bigint)``: the top terms, numbered from 0.

    ``orderBy(...).limit(n)`` plans as a bounded top-k (each task keeps at most n rows), so the
    single-partition numbering below only ever sees ``vocab_size`` rows.
    """
    if vocab_size <= 0:
        raise ValueError("vocab_size must be positive")
    order = [F.col("term_count").desc(), F.col("term").asc()]
    top = term_counts(terms, terms_col).orderBy(*order).limit(vocab_size)
    numbered = top.withColumn("term_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select("term_id", "term", F.col("term_count").cast("bigint").alias("term_count"))


def count_vectors_long(vectors: DataFrame, id_col: str = "doc_id", features_col: str = "features") -> DataFrame:
    """Long-form count vectors ``(doc_id, term_id int, tf bigint)``, one row per nonzero entry.

    The entries are read out of each document's sparse vector, so nothing is shuffled; documents without
    vocabulary terms give no row.
    """
    vector = vectors.select(id_col, F.unwrap_udt(features_col).alias("_v"))
    entries = vector.select(id_col, F.inline(F.arrays_zip("_v.indices", "_v.values")).alias("term_id", "_n"))
    return entries.select(id_col, "term_id", F.col("_n").cast("bigint").alias("tf"))


def collect_vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a driver-side list in term_id order (bounded by the vocabulary size)."""
    rows = vocabulary.select("term_id", "term").orderBy("term_id").collect()
    return [r.term for r in rows]


def count_vectors(
    terms: DataFrame,
    vocabulary_terms: list[str],
    terms_col: str = "terms",
    output_col: str = "features",
) -> DataFrame:
    """Adds a sparse ``features`` vector of raw term counts, computed row by row with no shuffle."""
    model = CountVectorizerModel.from_vocabulary(vocabulary_terms, inputCol=terms_col, outputCol=output_col)
    return model.transform(terms)


def corpus_stats(docs_with_text: DataFrame, vocabulary: DataFrame, vectors_long: DataFrame) -> DataFrame:
    """One row: corpus_size, vocab_size, nonzero_entries, token_occurrences.

    The three inputs are reduced in a single aggregation over their union instead of joining
    one-row results.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (
        docs_with_text.select(one.alias("d"), zero.alias("v"), zero.alias("n"), zero.alias("t"))
        .unionByName(vocabulary.select(zero.alias("d"), one.alias("v"), zero.alias("n"), zero.alias("t")))
        .unionByName(
            vectors_long.select(zero.alias("d"), zero.alias("v"), one.alias("n"), F.col("tf").cast("bigint").alias("t"))
        )
    )
    return parts.agg(
        F.coalesce(F.sum("d"), zero).alias("corpus_size"),
        F.coalesce(F.sum("v"), zero).alias("vocab_size"),
        F.coalesce(F.sum("n"), zero).alias("nonzero_entries"),
        F.coalesce(F.sum("t"), zero).alias("token_occurrences"),
    )


def count_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: documents with non-null text, empty ones included."""
    return docs.where(F.col(text_col).isNotNull()).agg(F.count(F.lit(1)).alias("corpus_size"))


def assign_doc_index(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, doc_index)``: dense positions 0..N-1 in ``doc_id`` order.

    Avoids a window over the whole corpus: the ids are range-partitioned, each partition numbers its
    rows locally, and a small per-partition count table (one row per partition) supplies the offsets.
    """
    ids = docs.select(F.col(id_col).alias("_id"))
    ranged = ids.repartitionByRange(F.col("_id")).sortWithinPartitions("_id")
    local = ranged.select(
        "_id",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits. The numbered rows
    # are checkpointed so that the counts and the numbering below see one and the same layout.
    local = local.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    checkpoint_root(docs.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    out = local.join(F.broadcast(offsets), "_part")
    return out.select(F.col("_id").alias(id_col), (F.col("_off") + F.col("_local")).alias("doc_index"))
