"""Jobs over wiki exports: XML dump chunks, parsed page tables, revision histories and edit streams.

The topic jobs share one shape: pick each page's current text, drop pages without text and
redirects (judged on the raw markup, before rendering), render the markup to plain text, then
prepare and train exactly as for a plain document table. Markup is rendered once, inside the
persisted term computation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiary.functions.markup import render_wikitext
from topiary.functions.time import utc_date
from topiary.operators import articles as ar
from topiary.operators import links as lk
from topiary.operators import revisions as rv
from topiary.operators import terms as tm
from topiary.operators import topics as tp
from topiary.operators.text import write_plain_text
from topiary.operators.vocabulary import DEFAULT_VOCAB_SIZE, count_vectors
from topiary.plans.corpus import corpus_of_terms, prepare_corpus, train_topics
from topiary.session import work_path
from topiary.sources import dump
from topiary.sources.tables import read_stop_words, read_table

SNAPSHOT_AS_OF = datetime(2020, 1, 1, tzinfo=timezone.utc)


@dataclass
class TopicReport:
    """Topics of a corpus and its statistics (corpus size, vocabulary size, nonzero entries, tokens)."""

    topics: DataFrame
    stats: DataFrame


# ---------------------------------------------------------------------------------------------
# Parsed page tables.


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.select_articles(read_table(spark, data_dir, "wiki_pages", ["id", "title", "ns", "redirect", "revision"], balance=True))


def select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct page id with the text of its last revision."""
    return _articles(spark, data_dir).select("doc_id", "title", "ns", "rev_id", "text")


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that carry text ('' counts as text)."""
    return ar.drop_null_text(_articles(spark, data_dir)).select("doc_id", "title", "text")


def drop_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with text that are not redirects, judged on the raw markup."""
    return ar.drop_redirects(_articles(spark, data_dir)).select("doc_id", "title", "text")


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect pages with their target from the markup and from the dump's redirect element."""
    return ar.redirect_targets(_articles(spark, data_dir))


def _moved_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.select_articles(read_table(spark, data_dir, "moved_pages", ["id", "title", "ns", "revision"])).select("doc_id", "title", "text")


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every redirect of a wiki after many page moves, followed to the page, dead end or cycle it finally leads to."""
    return lk.resolve_redirects(_moved_articles(spark, data_dir))


def article_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's rank by the links between articles, with links to redirects credited to the article behind them."""
    return lk.rank_articles(_moved_articles(spark, data_dir))


def section_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's section headings with level and shown number (redirects skipped)."""
    return ar.section_outline(ar.drop_redirects(_articles(spark, data_dir)))


def wikitext_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article with text rendered from markup to plain text."""
    articles = ar.drop_null_text(_articles(spark, data_dir))
    return articles.select("doc_id", "title", render_wikitext("text").alias("text"))


def export_plain_text(spark: SparkSession, data_dir: str, output_dir: str | None = None, wrap_col: int = 80) -> DataFrame:
    """Write every article as plain text wrapped at ``wrap_col`` columns, one JSON record per page."""
    out = output_dir or work_path(spark, "plain-text")
    articles = ar.drop_null_text(_articles(spark, data_dir)).select("doc_id", "title", "text")
    write_plain_text(articles, out, wrap_col=wrap_col)
    return spark.read.schema("doc_id bigint, title string, text string").json(out)


# ---------------------------------------------------------------------------------------------
# Raw XML dumps.


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_xml", ["chunk_id", "dump_file", "seq", "xml"], balance=True)


def read_wiki_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable dump chunk: page id, title, namespace, redirect target, last text."""
    return dump.read_wiki_dump(_chunks(spark, data_dir)).select(*dump.PAGE_COLUMNS)


def quarantine_bad_chunks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the chunks that hold no readable page to a quarantine table and return it."""
    out = output_dir or work_path(spark, "quarantine")
    dump.quarantine_bad_chunks(_chunks(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _topic_report(
    docs: DataFrame,
    stop_words: DataFrame | list[str],
    report_dir: str | None,
    k: int = tp.DEFAULT_K,
    max_iter: int = tp.DEFAULT_MAX_ITER,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    seed: int = tp.DEFAULT_SEED,
    terms_per_topic: int = tp.DEFAULT_TERMS_PER_TOPIC,
) -> TopicReport:
    corpus = prepare_corpus(docs, stop_words, vocab_size)
    corpus.keep_vectors()
    model = train_topics(corpus, k=k, max_iter=max_iter, seed=seed)
    topics = tp.describe_topics(model, terms_per_topic).select("topic", "rank", "term", "weight")
    stats = corpus.stats()
    if report_dir:
        stats.write.mode("overwrite").parquet(f"{report_dir}/stats")
        stats = docs.sparkSession.read.parquet(f"{report_dir}/stats")
    corpus.release()
    return TopicReport(topics=topics, stats=stats)


def _rendered(articles: DataFrame) -> DataFrame:
    """Drop pages without text and redirects, then render the markup."""
    kept = ar.drop_redirects(articles)
    return kept.select("doc_id", render_wikitext("text", number_sections=False).alias("text"))


@contextmanager
def dump_documents(chunks: DataFrame, quarantine_dir: str) -> Iterator[DataFrame]:
    """Rendered documents ``(doc_id, text)`` of a dump, for use inside a ``with`` block; unreadable chunks go to ``quarantine_dir``.

    Chunks are parsed once: pages and quarantine both read the parsed rows, which are kept on disk until the block ends.
    """
    keep = ("chunk_id", "dump_file", "seq")
    parsed = dump.parse_pages(chunks, keep=keep).persist(StorageLevel.DISK_ONLY)
    try:
        dump.rejected_rows(parsed, keep=keep).write.mode("overwrite").parquet(quarantine_dir)
        yield _rendered(dump.page_rows(parsed).withColumnRenamed("chunk_id", "doc_id"))
    finally:
        parsed.unpersist()


def topic_report_from_dump_files(
    spark: SparkSession,
    path: str,
    stop_words: DataFrame | list[str] | None = None,
    k: int = tp.DEFAULT_K,
    max_iter: int = tp.DEFAULT_MAX_ITER,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    seed: int = tp.DEFAULT_SEED,
    terms_per_topic: int = tp.DEFAULT_TERMS_PER_TOPIC,
    report_dir: str | None = None,
) -> TopicReport:
    """The whole job on raw XML dump files (plain or compressed; a file, folder or glob).

    Pages are read split at ``</page>``; malformed pages go to ``<report_dir>/quarantine``; pages
    without text and redirects are dropped; markup is rendered; the topics and the corpus
    statistics are returned. Without a stop-word table, Spark's default English list is used.
    """
    out = report_dir or work_path(spark, "topic-report")
    stops = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    with dump_documents(dump.read_dump_files(spark, path), f"{out}/quarantine") as docs:
        return _topic_report(docs, stops, out, k, max_iter, vocab_size, seed, terms_per_topic)


def preprocess_dump(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dump to stored vocabulary and long-form vectors; returns the corpus totals."""
    out = output_dir or work_path(spark, "preprocess-dump")
    with dump_documents(_chunks(spark, data_dir), f"{out}/quarantine") as docs:
        corpus = prepare_corpus(docs, read_stop_words(spark, data_dir), require_vocabulary=False)
        corpus.vocabulary.write.mode("overwrite").parquet(f"{out}/vocabulary")
        corpus.vectors_long().write.mode("overwrite").parquet(f"{out}/vectors")
        corpus.stats().write.mode("overwrite").parquet(f"{out}/stats")
        corpus.release()
    return spark.read.parquet(f"{out}/stats")


def topic_model_dump(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Whole job from raw XML dump chunks: ten topics of ten weighted stem terms."""
    out = report_dir or work_path(spark, "topic-model-dump")
    with dump_documents(_chunks(spark, data_dir), f"{out}/quarantine") as docs:
        return _topic_report(docs, read_stop_words(spark, data_dir), out).topics


def topic_model_wiki_pages(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Whole job from a parsed pages table: ten topics of ten weighted stem terms."""
    out = report_dir or work_path(spark, "topic-model-wiki-pages")
    docs = _rendered(_articles(spark, data_dir))
    return _topic_report(docs, read_stop_words(spark, data_dir), out).topics


# ---------------------------------------------------------------------------------------------
# Revision histories and edits.

_REVISION_COLUMNS = ["rev_id", "page_id", "title", "ns", "rev_ts", "text"]


def latest_revision_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's current revision (greatest rev_id) with its revision count."""
    return rv.latest_revision_per_page(read_table(spark, data_dir, "page_revisions", _REVISION_COLUMNS))


def revision_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The wiki as it stood just before ``as_of``."""
    return rv.revision_snapshot_as_of(read_table(spark, data_dir, "page_revisions", _REVISION_COLUMNS), as_of)


def topic_model_snapshot(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Topics of the wiki's current state, built from the full revision history."""
    out = report_dir or work_path(spark, "topic-model-snapshot")
    latest = rv.current_revisions(read_table(spark, data_dir, "page_revisions", _REVISION_COLUMNS))
    docs = _rendered(latest.withColumnRenamed("page_id", "doc_id"))
    return _topic_report(docs, read_stop_words(spark, data_dir), out).topics


def topic_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the share of each topic in the wiki's articles rose and fell, with topics trained on the latest year.

    ``(year, topic, documents, share, terms)`` for every year with a revision. A year's documents are the texts that
    stood at its end, redirects excepted; ``share`` is the mean over those with a vocabulary term, 0 if none has.
    Every text is rendered and scored once, however many years it stood.
    """
    revisions = read_table(spark, data_dir, "page_revisions", ["rev_id", "page_id", "rev_ts", "text"])
    years = [r["y"] for r in revisions.select(F.year(utc_date("rev_ts")).alias("y")).distinct().orderBy("y").collect()]
    texts = ar.drop_redirects(rv.yearly_periods(revisions)).select(
        F.col("page_id").alias("doc_id"), "since", F.coalesce("until", F.lit(max(years, default=0))).alias("until"), render_wikitext("text", number_sections=False).alias("text")
    )
    terms = tm.document_terms(texts, read_stop_words(spark, data_dir), keep=("since", "until")).persist(StorageLevel.MEMORY_AND_DISK)
    latest = terms.where(F.col("until") == max(years, default=0))
    corpus = corpus_of_terms(latest)
    topic_terms, weights = [[] for _ in range(tp.DEFAULT_K)], F.array_repeat(F.lit(0.0), tp.DEFAULT_K)
    if corpus.vocabulary_terms:
        model = train_topics(corpus)
        for row in tp.describe_topics(model).orderBy("topic", "rank").collect():
            topic_terms[row["topic"]].append(row["term"])
        terms_scored = model.model.transform(count_vectors(terms, corpus.vocabulary_terms))
        weights = vector_to_array("topicDistribution")
    else:
        terms_scored = terms
    scored = terms_scored.select("since", "until", weights.alias("w"))
    # Texts that stood in the same years are added up first; what is left to deal to years is a few rows.
    sums = scored.groupBy("since", "until").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.array_max("w") > 0).alias("scored"),
        F.array(*[F.sum(F.get("w", F.lit(i))) for i in range(tp.DEFAULT_K)]).alias("w"),
    )
    out = work_path(spark, "topic-shares")
    sums.write.parquet(out)
    terms.unpersist()
    topics = spark.createDataFrame([(y, i, t) for y in years for i, t in enumerate(topic_terms)], "year int, topic int, terms array<string>")
    stood = topics.join(F.broadcast(spark.read.parquet(out)), F.col("year").between(F.col("since"), F.col("until")), "left")
    share = F.coalesce(F.sum(F.get("w", "topic")) / F.nullif(F.sum("scored"), F.lit(0)), F.lit(0.0))
    return stood.groupBy("year", "topic", "terms").agg(F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("documents"), share.alias("share")).select(
        "year", "topic", "documents", "share", "terms"
    )


def _base_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _articles(spark, data_dir).select(
        F.col("doc_id").alias("page_id"), "title", "ns", "rev_id", "text", "updated_ts"
    )


_EDIT_COLUMNS = ["edit_id", "page_id", "title", "ns", "rev_id", "op", "edit_ts", "received_ts", "text"]


def upsert_page_edits(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge post-dump edits into the article table and store the result."""
    out = output_dir or work_path(spark, "articles")
    edits = read_table(spark, data_dir, "page_edits", _EDIT_COLUMNS)
    merged = rv.apply_edits(_base_articles(spark, data_dir), rv.winning_edits(edits))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
