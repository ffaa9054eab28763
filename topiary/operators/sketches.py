"""Bounded-memory estimates over term streams: heavy hitters, distinct counts and length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiary.operators.terms import explode_terms

# Terms tracked by each sketch; an estimate is off by a small multiple of (term occurrences) / capacity.
DEFAULT_SUMMARY_CAPACITY = 20_000


def approx_top_terms(
    terms: DataFrame, n: int = 100, terms_col: str = "terms", capacity: int = DEFAULT_SUMMARY_CAPACITY
) -> DataFrame:
    """``(rank, term, estimated_count)``: the ``n`` most frequent terms in one bounded-memory pass.

    Every task keeps a frequent-items sketch of at most ``capacity`` terms; the sketches are merged. A corpus
    without terms gives no rows.
    """
    if capacity < n:
        raise ValueError("capacity must be at least n")
    top = explode_terms(terms, terms_col).agg(F.expr(f"approx_top_k(term, {n}, {capacity})").alias("top"))
    rows = top.select(F.inline("top")).toDF("term", "estimated_count")
    order = Window.orderBy(F.desc("estimated_count"), "term")
    return rows.select(
        F.row_number().over(order).cast("int").alias("rank"), "term", F.col("estimated_count").cast("bigint").alias("estimated_count")
    )


def approx_distinct_terms(terms: DataFrame, terms_col: str = "terms", rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of different terms (order and repeats do not matter)."""
    exploded = terms.select(F.explode_outer(terms_col).alias("term")).where(F.col("term").isNotNull())
    return exploded.agg(
        F.approx_count_distinct("term", rsd).cast("bigint").alias("distinct_terms")
    )


def approx_length_quantiles(
    terms: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    terms_col: str = "terms",
    accuracy: int = 10_000,
) -> DataFrame:
    """``(quantile, term_count)``: approximate quantiles of document length in terms (rank error 1/accuracy)."""
    lengths = terms.select(F.size(terms_col).cast("bigint").alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "term_count")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("term_count").cast("bigint")
    )
