"""Articles from parsed dump pages: projection, de-duplication, redirects and section outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiary.functions import markup as mk
from topiary.functions import text as tx


def select_articles(pages: DataFrame) -> DataFrame:
    """``(doc_id, title, ns, rev_id, text, updated_ts, marked_target)``: one row per distinct page id.

    The text, revision id and timestamp come from the *last* revision in array order;
    ``marked_target`` is the page's own redirect element, when it has one. Rows that
    repeat a page id are copies; they are collapsed after projecting away the other revisions, with
    a partial (map-side) de-duplication so a much-repeated page never lands whole on one task.
    """
    last = F.try_element_at(F.col("revision"), F.lit(-1))
    has_ts = "timestamp" in pages.schema["revision"].dataType.elementType.fieldNames()
    has_redirect = "redirect" in pages.columns
    projected = pages.select(
        F.col("id").alias("doc_id"),
        "title",
        "ns",
        last["id"].cast("bigint").alias("rev_id"),
        last["text"].alias("text"),
        (last["timestamp"] if has_ts else F.lit(None).cast("timestamp")).alias("updated_ts"),
        (F.col("redirect._title") if has_redirect else F.lit(None).cast("string")).alias("marked_target"),
    )
    return projected.dropDuplicates(["doc_id"])


def drop_null_text(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """Articles whose text is not null ('' and white space count as text)."""
    return articles.where(F.col(text_col).isNotNull())


def drop_redirects(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """Articles with text that is not a redirect, judged on the raw markup."""
    return articles.where(F.col(text_col).isNotNull() & ~tx.is_redirect(text_col))


_REDIRECT_TARGET = r"^\s*(?i:#redirect)\s*:?\s*\[\[([^\]|#]*)"
_REDIRECT_CLOSED = r"(?s)^\s*(?i:#redirect)\s*:?\s*\[\[.*\]\]"


def redirect_target(text_col: str = "text") -> Column:
    """Where a redirect's markup leads: after ``[[`` up to the first ``]``, ``|`` or ``#``, trimmed; null when no ``]]`` follows."""
    target = F.regexp_replace(F.regexp_extract(text_col, _REDIRECT_TARGET, 1), r"^\s+|\s+$", "")
    return F.when(F.col(text_col).rlike(_REDIRECT_CLOSED), target)


def redirect_targets(articles: DataFrame, marked_col: str = "marked_target") -> DataFrame:
    """``(doc_id, title, target, marked_target)`` for every redirect article.

    ``target`` is what the markup says (:func:`redirect_target`); ``marked_target`` is the dump's own redirect
    element, when present.
    """
    redirects = articles.where(tx.is_redirect("text"))
    return redirects.select("doc_id", "title", redirect_target("text").alias("target"), F.col(marked_col).alias("marked_target"))


def section_outline(articles: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, position, level, number, title)``: every section heading with its shown number.

    Headings inside templates, comments and tags do not count (:func:`topiary.functions.markup.outline`). A
    level-L heading shows one counter per depth d = 2..L: the number of level-d headings since the
    last heading of a level below d, at least 1. Each counter is two running sums over the
    article's headings - one numbering the stretches between headings of a level below d, one
    counting level-d headings within a stretch - so the work is linear in the headings. Only
    heading rows are shuffled (once, by article); the later windows reuse that partitioning.
    """
    heads = articles.select(id_col, F.posexplode(mk.outline(F.col(text_col))).alias("position", "h")).select(
        id_col, F.col("position").cast("int").alias("position"), F.col("h.level").alias("level"), F.col("h.title").alias("title")
    )
    running = Window.partitionBy(id_col).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depths = range(2, 7)
    for d in depths:
        heads = heads.withColumn(f"_stretch{d}", F.sum(F.when(F.col("level") < d, 1).otherwise(0)).over(running))
    for d in depths:
        within = (
            Window.partitionBy(id_col, f"_stretch{d}")
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        heads = heads.withColumn(f"_count{d}", F.sum(F.when(F.col("level") == d, 1).otherwise(0)).over(within))
    number = F.concat_ws(
        "",
        *[F.when(F.col("level") >= d, F.concat(F.greatest(F.col(f"_count{d}"), F.lit(1)).cast("string"), F.lit("."))) for d in depths],
    )
    return heads.select(id_col, "position", F.col("level").cast("int").alias("level"), number.alias("number"), "title")
