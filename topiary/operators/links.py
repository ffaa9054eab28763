"""Links between wiki pages: redirects followed to their end, and articles ranked by who links to them.

Pages are matched by title, so a much-linked page is a hot key. Every join here keeps one row per page on one side;
the other side, which holds the repeats, is split over tasks by adaptive execution, and counts are added up in each
task before they are exchanged. Intermediate states are checkpointed in the shared folder, so that neither the plans
nor the work after a lost executor grow with the number of passes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiary.functions import text as tx
from topiary.operators.articles import redirect_target
from topiary.session import checkpoint_root


def _titles(pages: DataFrame) -> DataFrame:
    """``(name, page_id, is_redirect)``: the page that each title means, the one with the smallest id if several have it."""
    first = F.min(F.struct(F.col("doc_id").alias("page_id"), "is_redirect"))
    return pages.groupBy(F.col("title").alias("name")).agg(first.alias("page")).select("name", "page.*")


def _with_kind(articles: DataFrame) -> DataFrame:
    return articles.select("doc_id", "title", "text", F.coalesce(tx.is_redirect("text"), F.lit(False)).alias("is_redirect"))


def resolve_redirects(articles: DataFrame) -> DataFrame:
    """``(doc_id, title, outcome, final_id, final_title, hops, cycle_id)`` for every redirect page of ``(doc_id, title, text)``.

    Every redirect points to the page it has reached so far. In each pass it jumps on to where that page points, so
    the distance doubles: a chain of a thousand redirects takes ten passes. The outcome is ``resolved`` at a page that
    is no redirect, ``missing`` at a target without a page (``final_title`` is that target), else ``cycle``, and
    ``cycle_id`` is the smallest page id on the cycle. ``hops`` counts the targets followed by resolved redirects.
    """
    checkpoint_root(articles.sparkSession)
    pages = _with_kind(articles).select("doc_id", "title", "is_redirect", F.when(F.col("is_redirect"), redirect_target("text")).alias("target"))
    first = pages.where("is_redirect").drop("is_redirect").join(_titles(pages), F.col("target") == F.col("name"), "left")
    at_redirect = F.coalesce("is_redirect", F.lit(False))
    # ``least`` is the smallest id among the pages left behind on the way to ``at``.
    state = first.select(
        "doc_id", "title", F.col("page_id").alias("at"), "target", F.lit(1).alias("hops"), at_redirect.alias("open"), F.col("doc_id").alias("least")
    ).checkpoint()
    seen = None
    while True:
        # A chain of a certain length holds chains of all shorter lengths. So once a pass ends no chain, the rest are
        # cycles and what leads to them. They are done when all have arrived on their cycle (jumps then only
        # permute the pages reached) and know its smallest id.
        still = state.where("open").agg(F.count(F.lit(1)), F.countDistinct("at"), F.bit_xor(F.xxhash64("doc_id", "least"))).first()
        if still == seen or not still[0]:
            break
        seen = still
        onward = state.select(
            F.col("doc_id").alias("at"), F.col("at").alias("to"), F.col("target").alias("to_target"), F.col("hops").alias("more"),
            F.col("open").alias("to_open"), F.col("least").alias("to_least"),
        )
        # On a cycle hops double for ever; beyond the largest number they turn null, and nobody asks for them.
        hops = F.try_add("hops", "more")
        jumped = state.where("open").join(onward, "at").select(
            "doc_id", "title", F.col("to").alias("at"), F.col("to_target").alias("target"), hops.alias("hops"), F.col("to_open").alias("open"),
            F.least("least", "to_least").alias("least"),
        )
        state = state.where("not open").unionByName(jumped).checkpoint()
    on_cycle = state.where("open").select(F.col("doc_id").alias("at"), F.col("least").alias("cycle_id"))
    outcome = F.when(F.col("open"), "cycle").when(F.col("at").isNull(), "missing").otherwise("resolved")
    ended = state.withColumn("outcome", outcome)
    cycles = ended.where("open").join(on_cycle, "at").select("doc_id", "title", "outcome", "cycle_id")
    done = ended.where("not open").select(
        "doc_id", "title", "outcome", F.col("at").alias("final_id"), F.col("target").alias("final_title"), F.when(F.col("outcome") == "resolved", F.col("hops")).alias("hops")
    )
    both = done.unionByName(cycles, allowMissingColumns=True)
    return both.select("doc_id", "title", "outcome", "final_id", "final_title", "hops", "cycle_id")


def link_titles(text: Column | str) -> Column:
    """Titles that a text links to, in order with repeats: what follows ``[[`` up to the first ``]``, ``|`` or ``#``, trimmed.

    Links that are never closed count only if a later link closes the text; a null text has none.
    """
    closed = F.regexp_extract(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"(?s)^.*\]\]", 0)
    ended = F.filter(F.split(closed, r"\[(?=\[)"), lambda x, i: (i > 0) & x.rlike(r"^\[[^\]|#]*[\]|#]"))
    return F.transform(ended, lambda x: F.regexp_replace(F.regexp_extract(x, r"^\[([^\]|#]*)", 1), r"^\s+|\s+$", ""))


def article_links(articles: DataFrame) -> DataFrame:
    """``(source, target)``: every article that an article of ``(doc_id, title, text)`` links to, once, itself excepted.

    A link to a redirect leads to the article where the redirect ends; links that end at no article are left out.
    """
    pages = _with_kind(articles)
    ends = resolve_redirects(articles).where("outcome = 'resolved'").select(F.col("doc_id").alias("page_id"), "final_id")
    meant = _titles(pages).join(ends, "page_id", "left").where("final_id is not null or not is_redirect")
    meant = meant.select("name", F.coalesce("final_id", "page_id").alias("target"))
    named = pages.where("not is_redirect").select(F.col("doc_id").alias("source"), F.explode_outer(F.array_distinct(link_titles("text"))).alias("name"))
    return named.join(meant, "name").where("source != target").select("source", "target").distinct()


def rank_articles(articles: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, links_per_part: int = 100_000) -> DataFrame:
    """``(doc_id, title, in_links, out_links, rank)`` for every page of ``(doc_id, title, text)`` that is no redirect.

    An article passes ``damping`` of its rank on to the articles it links to, in equal parts, or to all articles if
    it links to none; the rest is dealt evenly. Ranks sum to 1. They are computed pass by pass until what all ranks
    together can still change is below ``tolerance``. An empty table gives an empty result.

    Links are dealt out once and stay where they are; only ranks travel. An article with more than ``links_per_part``
    links has them in several parts, each with its own copy of the rank.
    """
    spark = articles.sparkSession
    checkpoint_root(spark)
    links = article_links(articles).checkpoint()
    out_links = links.groupBy(F.col("source").alias("doc_id")).agg(F.count(F.lit(1)).alias("out_links"))
    in_links = links.groupBy(F.col("target").alias("doc_id")).agg(F.count(F.lit(1)).alias("in_links"))
    nodes = _with_kind(articles).where("not is_redirect").select("doc_id", "title").join(in_links, "doc_id", "left").join(out_links, "doc_id", "left")
    nodes = nodes.fillna(0, ["in_links", "out_links"]).checkpoint()
    n, idle = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("out_links") == 0)).first()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))

    parts = F.ceil(F.col("out_links") / links_per_part).cast("int")
    placed = links.join(out_links.select(F.col("doc_id").alias("source"), parts.alias("parts")), "source")
    placed = placed.select("source", F.pmod(F.xxhash64("target"), "parts").cast("int").alias("part"), "target")
    placed = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source", "part").sortWithinPartitions("source", "part").persist(StorageLevel.MEMORY_AND_DISK)

    ranks = nodes.select("doc_id", "out_links", F.lit(1 / n).alias("rank"))
    idle_rank, change = idle / n, 1.0
    while change * damping / (1 - damping) > tolerance:
        given = ranks.where("out_links > 0").select(
            F.col("doc_id").alias("source"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), (F.col("rank") / F.col("out_links")).alias("share")
        )
        # Merged in every pass: a broadcast would send all ranks through the driver each time.
        passed = placed.join(given.hint("merge"), ["source", "part"]).groupBy(F.col("target").alias("doc_id")).agg(F.sum("share").alias("passed"))
        rank = F.lit((1 - damping + damping * idle_rank) / n) + damping * F.coalesce("passed", F.lit(0.0))
        ranks = ranks.withColumnRenamed("rank", "before").join(passed.hint("merge"), "doc_id", "left").select("doc_id", "out_links", rank.alias("rank"), "before").checkpoint()
        idle_rank, change = ranks.agg(F.sum(F.when(F.col("out_links") == 0, F.col("rank")).otherwise(0.0)), F.sum(F.abs(F.col("rank") - F.col("before")))).first()
        ranks = ranks.drop("before")
    placed.unpersist()
    return nodes.join(ranks.select("doc_id", "rank"), "doc_id").select("doc_id", "title", "in_links", "out_links", "rank")
