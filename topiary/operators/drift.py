"""How a growing corpus changes its vocabulary from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiary.operators.vocabulary import DEFAULT_VOCAB_SIZE
from topiary.session import checkpoint_root


def vocabulary_changes(counts: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(month, term, change, term_id, term_count)``: terms that enter or leave the vocabulary with each month.

    ``counts (month, term, term_count)`` holds the occurrences that each month added; a month without terms has a row
    with a null term. A month's vocabulary is the ``vocab_size`` terms with the most occurrences so far, ties by
    term, numbered from 0. ``change`` is ``entered`` or ``left``, ``term_id`` the number in the vocabulary that holds
    the term, and ``term_count`` its occurrences up to that month.

    A term's total stands until the month it occurs again, so only months with occurrences are shuffled. The rows
    between are made afterwards, where each task keeps its ``vocab_size`` best of a month at once.
    """
    checkpoint_root(counts.sparkSession)
    months = [r["month"] for r in counts.select("month").distinct().orderBy("month").collect()]
    place = F.array_position(F.array(*[F.lit(m) for m in months]).cast("array<date>"), F.col("month")).cast("int")
    by_term = Window.partitionBy("term").orderBy("place")
    totals = counts.where("term is not null").groupBy("month", "term").agg(F.sum("term_count").alias("added")).withColumn("place", place)
    totals = totals.select(
        "term", "place", F.sum("added").over(by_term.rowsBetween(Window.unboundedPreceding, 0)).alias("term_count"),
        (F.coalesce(F.lead("place").over(by_term), F.lit(len(months) + 1)) - 1).alias("until"),
    ).checkpoint()
    standing = totals.select("term", "term_count", F.explode(F.sequence("place", "until")).alias("place"))
    order = Window.partitionBy("place").orderBy(F.desc("term_count"), "term")
    held = standing.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= vocab_size)
    held = held.select("place", "term", (F.col("rank") - 1).alias("term_id"), "term_count").checkpoint()

    before = held.select((F.col("place") + 1).alias("place"), "term", "term_id")
    entered = held.join(before, ["place", "term"], "left_anti").withColumn("change", F.lit("entered"))
    left = before.where(F.col("place") <= len(months)).join(held, ["place", "term"], "left_anti").withColumnRenamed("place", "now")
    left = left.join(totals, "term").where("now between place and until").select(F.col("now").alias("place"), "term", "term_id", "term_count", F.lit("left").alias("change"))
    month = F.get(F.array(*[F.lit(m) for m in months]).cast("array<date>"), F.col("place") - 1)
    return entered.unionByName(left).select(month.alias("month"), "term", "change", "term_id", "term_count")
