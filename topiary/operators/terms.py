"""From document text to terms: normalisation, stemming, stop words and per-term statistics.

A document's *terms* are: ASCII numbers removed, lower-cased, split into Unicode word segments,
Porter-stemmed, minus stop words. All steps but stemming are JVM expressions evaluated row by row,
so building terms never shuffles; the counting operators below shuffle once, on the term, after
map-side partial aggregation (frequent terms collapse to one row per task before the exchange).
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiary.functions import text as tx
from topiary.functions.stemming import stem_strings, stem_tokens
from topiary.session import checkpoint_root

# Stop lists at most this long are shipped to tasks inside the filter; longer ones are applied
# with a join instead.
STOP_LIST_INLINE_LIMIT = 200_000

# How many terms' document counts are sent to all tasks: at most 255 characters each, so a few dozen megabytes.
COMMON_TERMS = 100_000


def normalize_stop_words(stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """The exact set of words the stop-word step removes: ``(word, sources, langs)``.

    Each entry is trimmed and lower-cased; blank entries are dropped; one row per distinct word,
    listing the distinct sources and non-null languages that produced it.
    """
    has_source = "source" in stop_words.columns
    has_lang = "lang" in stop_words.columns
    normalized = stop_words.select(
        tx.normalize_stop_word(word_col).alias("word"),
        (F.col("source") if has_source else F.lit(None).cast("string")).alias("source"),
        (F.col("lang") if has_lang else F.lit(None).cast("string")).alias("lang"),
    ).where(F.col("word") != "")
    return normalized.groupBy("word").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("lang")).alias("langs"),
    )


def stop_word_list(stop_words: DataFrame, word_col: str = "word") -> list[str] | None:
    """The normalised stop words as a sorted list when the list is small enough to inline, else None."""
    words = stop_words.select(tx.normalize_stop_word(word_col).alias("w")).where(F.col("w") != "")
    words = words.distinct()
    head = words.limit(STOP_LIST_INLINE_LIMIT + 1).collect()
    if len(head) > STOP_LIST_INLINE_LIMIT:
        return None
    return sorted(r.w for r in head)


def remove_stop_words(
    df: DataFrame,
    input_col: str,
    output_col: str,
    stop_words: DataFrame | list[str],
    id_col: str | None = None,
) -> DataFrame:
    """Remove stop words from an ``array<string>`` column, keeping order and repeats of the rest.

    Words are compared exactly; callers pass lower-cased words and the stop list is lower-cased.
    Small stop lists (the usual case) are applied by Spark's ``StopWordsRemover`` with no shuffle.
    A list too long to inline is applied with an anti-join on the word, after which the arrays are
    rebuilt in their original order; that path needs a unique ``id_col``.
    """
    words = stop_words if isinstance(stop_words, list) else stop_word_list(stop_words)
    if words is not None:
        # StopWordsRemover rejects null arrays: feed it an empty array and restore the null after.
        empty = F.array().cast(T.ArrayType(T.StringType()))
        guarded = df.withColumn("_sw_in", F.coalesce(F.col(input_col), empty))
        remover = StopWordsRemover(inputCol="_sw_in", outputCol="_sw_out", stopWords=words, caseSensitive=True)
        out = remover.transform(guarded)
        out = out.withColumn(output_col, F.when(F.col(input_col).isNull(), F.lit(None)).otherwise(F.col("_sw_out")))
        return out.drop("_sw_in", "_sw_out")
    if id_col is None:
        raise ValueError("a stop list this long needs id_col to rebuild the arrays")
    stop = stop_words.select(tx.normalize_stop_word("word").alias("_w")).distinct()
    exploded = df.select(id_col, F.posexplode_outer(input_col).alias("_pos", "_w")).where(F.col("_w").isNotNull())
    kept = exploded.join(stop, "_w", "left_anti")
    rebuilt = kept.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_w"))), lambda s: s["_w"]).alias(
            output_col
        )
    )
    out = df.join(rebuilt, id_col, "left")
    return out.withColumn(
        output_col,
        F.when(F.col(input_col).isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col(output_col), F.array().cast(T.ArrayType(T.StringType())))
        ),
    )


def explode_terms(df: DataFrame, terms_col: str = "terms", keep: tuple[str, ...] = (), alias: str = "term") -> DataFrame:
    """``(*keep, term)``: one row per term occurrence.

    Uses the outer generator and drops the null rows it emits for empty arrays: a plain ``explode``
    makes the optimizer infer a ``size(terms) > 0`` filter and push it below the input's exchange,
    which would evaluate the stemmer twice.
    """
    return df.select(*keep, F.explode_outer(terms_col).alias(alias)).where(F.col(alias).isNotNull())


def word_tokens(text: Column | str) -> Column:
    """Words of a text before stemming: numbers stripped, lower-cased, UAX #29 segments."""
    return tx.tokenize(tx.lowercase(tx.strip_numbers(text)))


def stem_column(text: Column | str) -> Column:
    """Stems of a text, in order with repeats (no stop-word removal)."""
    return stem_tokens(word_tokens(text))


def normalize_text(df: DataFrame, text_col: str = "text", output_col: str = "text") -> DataFrame:
    """Replace text by its space-joined stems; no words gives ''; null stays null."""
    joined = F.array_join(stem_column(text_col), " ")
    return df.withColumn(output_col, F.when(F.col(text_col).isNull(), None).otherwise(joined))


def document_terms(
    docs: DataFrame,
    stop_words: DataFrame | list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
    output_col: str = "terms",
) -> DataFrame:
    """``(id, *keep, terms)`` for every document with non-null text; empty documents are kept."""
    base = docs.where(F.col(text_col).isNotNull()).select(
        id_col, *keep, stem_column(text_col).alias("_stems")
    )
    out = remove_stop_words(base, "_stems", output_col, stop_words, id_col=id_col)
    return out.select(id_col, *keep, output_col)


def term_statistics(terms: DataFrame, terms_col: str = "terms", by: tuple[str, ...] = (), keep_null: bool = False) -> DataFrame:
    """``(*by, term, term_count, doc_count)``: occurrences and containing documents of every term.

    Null terms are left out, unless ``keep_null`` is set; documents without terms then count as one null term.

    One pass and one shuffle: each document contributes an occurrence row per term occurrence and a
    document row per distinct term, and the aggregation is partial before the exchange.
    """
    rows = terms.select(
        *by,
        F.inline_outer(
            F.concat(
                F.transform(terms_col, lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
                F.transform(
                    F.array_distinct(terms_col),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d")),
                ),
            )
        ),
    )
    return (rows if keep_null else rows.where(F.col("term").isNotNull())).groupBy(*by, "term").agg(
        F.sum("o").cast("bigint").alias("term_count"),
        F.sum("d").cast("bigint").alias("doc_count"),
    )


def document_keywords(terms: DataFrame, per_document: int = 10, common: int = COMMON_TERMS, id_col: str = "doc_id", terms_col: str = "terms") -> DataFrame:
    """``(doc_id, rank, term, score)``: the terms that set each document apart from the rest of the corpus.

    A term scores tf x ln((N + 1) / (df + 1)), rounded to six decimals: its occurrences in the document, weighted by
    how few of all N documents have it. Ties go to the smaller term; documents without terms give no rows.

    The document counts of the ``common`` most widespread terms are sent to all tasks, so their many rows are scored
    where they are. Any other term has at most one row in ``common``, so the join that looks it up has no hot key.
    """
    checkpoint_root(terms.sparkSession)
    n = terms.count()
    rows = explode_terms(terms, terms_col, keep=(id_col,)).groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    spread_of = rows.groupBy("term").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    widespread = F.broadcast(spread_of.orderBy(F.desc("df"), "term").limit(common))
    rare = rows.join(widespread, "term", "left_anti").join(spread_of.join(widespread, "term", "left_anti"), "term")
    score = F.round(F.col("tf") * F.log(F.lit(n + 1) / (F.col("df") + 1)), 6)
    scored = rows.join(widespread, "term").unionByName(rare).select(id_col, "term", score.alias("score"))
    order = Window.partitionBy(id_col).orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_document).select(id_col, "rank", "term", "score")


def term_counts(terms: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``(term, term_count)``: total occurrences of every term."""
    return explode_terms(terms, terms_col).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))


def distinct_terms_in_order(terms_col: str = "terms") -> Column:
    """A document's distinct terms in order of first appearance (``array_distinct`` keeps order)."""
    return F.array_distinct(F.col(terms_col))


def stem_dictionary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, stem, occurrences, documents)`` for every distinct word of the corpus.

    Words are counted first (partial aggregation, one shuffle on the word); the stemmer then runs
    once per distinct word instead of once per occurrence.
    """
    words = docs.where(F.col(text_col).isNotNull()).select(id_col, word_tokens(text_col).alias("w"))
    stats = term_statistics(words, "w").withColumnRenamed("term", "word")
    return stats.select(
        "word",
        stem_strings("word").alias("stem"),
        F.col("term_count").alias("occurrences"),
        F.col("doc_count").alias("documents"),
    )
