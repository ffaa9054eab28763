"""Mixing sources to target weights, with built-in expressions alone.

The corpus is a tree, for instance of domains, languages and sources. A token budget enters at the root and
every node shares its part among its children by weight. A child can use no more than its own tokens times the
greatest number of epochs; what it cannot use goes to its siblings, and only what the whole family cannot use
goes back up. A leaf's budget then becomes a number of whole epochs and a prefix of one more, in an order that
the seed and the epoch decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiary.llm.expressions import words
from topiary.session import checkpoint_root

#: Tables with one row per leaf are sent to all tasks up to this size; larger ones are joined by a shuffle.
BROADCAST_LEAVES = 200_000

_BITS = 52  # of an order key, the bits below its bucket: 4,096 buckets


def share(nodes: DataFrame, parent: list[str], budget: str, capacity: str, weight: str, output: str) -> DataFrame:
    """Share each parent's ``budget`` among its rows by ``weight``, none getting more than its ``capacity``.

    Rows are visited from the one that fills up first. If all before a row are full, what is left per unit of
    weight is a level; the highest of these levels is the one at which the whole budget is used.
    """
    order = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(F.col(capacity) / F.col(weight), *[c for c in nodes.columns if c.startswith("_level")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col(budget) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))) / F.sum(weight).over(after)
    levelled = nodes.withColumn("_l", level).withColumn("_l", F.max("_l").over(Window.partitionBy(*(parent or [F.lit(0)]))))
    return levelled.withColumn(output, F.greatest(F.lit(0.0), F.least(F.col(capacity), F.col(weight) * F.col("_l")))).drop("_l")


def leaf_budgets(
    leaves: DataFrame,
    names: list[str],
    weights: dict[tuple[str, ...], float],
    budget: float | None,
    max_epochs: float,
    temperature: float,
    unlisted_share: float | None = None,
) -> DataFrame:
    """Add ``_budget`` to a table of leaves with their ``_tokens``, level by level from the root.

    Siblings with a given weight divide their part of the budget by it, and the others theirs by their tokens to
    the power of ``temperature``. The others' part is ``unlisted_share``, or else what they have of the tokens, so
    the mixture is the same for a small and a large corpus.
    """
    out = leaves.where("_tokens > 0").withColumn("_capacity", F.col("_tokens") * float(max_epochs))
    budgets = None
    for depth in range(1, len(names) + 1):
        path, parent = names[:depth], names[: depth - 1]
        nodes = out.groupBy(*path).agg(F.sum("_capacity").cast("double").alias("_capacity"), F.sum("_tokens").cast("double").alias("_tokens"))
        given = [(k, w) for k, w in weights.items() if len(k) == depth]
        target: Column = F.lit(None).cast("double")
        for key, value in given:
            same = F.lit(True)
            for name, part in zip(path, key, strict=True):
                same = same & (F.col(name) == part)
            target = F.when(same, F.lit(float(value))).otherwise(target)
        nodes = nodes.withColumn("_target", target).withColumn("_listed", F.col("_target").isNotNull())
        family = parent or [F.lit(0)]
        alike = Window.partitionBy(*family, "_listed")
        part = F.sum("_tokens").over(alike) / F.sum("_tokens").over(Window.partitionBy(*family))
        if unlisted_share is not None:
            part = F.when(part < 1, F.when(F.col("_listed"), 1.0 - unlisted_share).otherwise(float(unlisted_share))).otherwise(part)
        own = F.coalesce("_target", F.pow("_tokens", F.lit(float(temperature))))
        # Targets may all be 0.
        weight = F.coalesce(F.try_divide(own, F.sum(own).over(alike)) * part, F.lit(0.0))
        nodes = nodes.withColumn("_weight", F.greatest(weight, F.lit(1e-12))).drop("_target", "_listed")
        if budgets is None:
            every = F.sum("_tokens").over(Window.partitionBy(F.lit(0)))
            nodes = nodes.withColumn("_from", every if budget is None else F.lit(float(budget)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("_budget", "_from"), parent)
        budgets = share(nodes, parent, "_from", "_capacity", "_weight", "_budget").select(*path, "_budget")
    return out.select(*names, "_tokens").join(budgets, names)


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[tuple[str, ...], float] | None = None,
    budget: float | None = None,
    max_epochs: float = 4,
    temperature: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    unlisted_share: float | None = None,
) -> DataFrame:
    """The documents that make up the mixture, with ``n_tokens`` (words) and ``copies``, how often each is used.

    ``levels`` names the columns of the tree from the root down, ``weights`` gives weights among siblings by
    path, as ``{("web",): 3, ("books",): 1, ("web", "en"): 2, ("web", "de"): 1}``. Siblings without a weight together
    get ``unlisted_share`` of their parent's budget, by default their share of its tokens, and the weights divide the
    rest; so a weight that no sibling shares has an effect only if ``unlisted_share`` is set, or if it is 0. ``budget`` is in tokens, by default those of all documents. A
    document belongs to its leaf's last, partial epoch if at least half of it lies within the budget. Nulls in a
    level form a node named ''. Documents without words, null texts among them, carry no tokens and are left out.
    Rows that repeat an id are used alike, an empty table gives an empty result, and all columns are returned; ``n_tokens``
    and ``copies`` replace columns of these names.

    What is found for each leaf is checkpointed at every step. Each step reads it more than once, and a plan that repeats
    all steps before it takes hundreds of megabytes where the job is planned.
    """
    checkpoint_root(docs.sparkSession)
    names = [f"_level{i}" for i in range(len(levels))]
    level = {n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels, strict=True)}
    # The table's own columns go by number until the end, so that none clashes with a column made here.
    own = {c: f"_own{i}" for i, c in enumerate(docs.columns)}
    n_tokens = F.size(words(F.col(text_col))).cast("bigint").alias("n_tokens")
    counted = docs.select(*[F.col(c).alias(o) for c, o in own.items()], *[c.alias(n) for n, c in level.items()], n_tokens).where("n_tokens > 0")
    slim = counted.select(F.col(own[id_col]).alias("_id"), *names, "n_tokens").persist()

    leaves = slim.groupBy(*names).agg(F.sum("n_tokens").alias("_tokens")).checkpoint()
    leaves = leaf_budgets(leaves, names, weights or {}, budget, max_epochs, temperature, unlisted_share)
    leaves = leaves.select(*names, F.floor(F.col("_budget") / F.col("_tokens") + 1e-9).alias("_epochs"), "_budget", "_tokens")
    leaves = leaves.withColumn("_rest", F.greatest(F.lit(0.0), F.col("_budget") - F.col("_epochs") * F.col("_tokens"))).select(*names, "_epochs", "_rest").checkpoint()
    small = leaves.count() <= BROADCAST_LEAVES

    def with_leaf(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(F.broadcast(table) if small else table, names, how)

    def order_key(of: str) -> Column:
        return F.xxhash64(F.col(of), F.lit(seed), F.col("_epochs"))

    # Where each leaf's prefix ends: first the bucket of order keys, then the key inside that bucket.
    keyed = with_leaf(slim, leaves).withColumn("_key", order_key("_id")).withColumn("_bucket", F.shiftright("_key", _BITS))
    sums = keyed.groupBy(*names, "_bucket", "_rest").agg(F.sum("n_tokens").alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*names).orderBy("_bucket"))
    ends = sums.withColumn("_until", so_far).where("_until > _rest").groupBy(*names).agg(F.min(F.struct("_bucket", (F.col("_until") - F.col("_n")).alias("before"))).alias("_end")).checkpoint()
    last = with_leaf(keyed, ends).where("_bucket = _end._bucket")
    running = F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("_key", "_id"))
    inside = last.withColumn("_until", F.col("_end.before") + running).where("_until - n_tokens / 2 <= _rest")
    cuts = inside.groupBy(*names).agg(F.max("_key").alias("_cut"))
    plan = with_leaf(with_leaf(leaves, ends.select(*names, F.col("_end._bucket").alias("_last")), "left"), cuts, "left").checkpoint()
    slim.unpersist()

    out = with_leaf(counted, plan).withColumn("_key", order_key(own[id_col]))
    partly = F.coalesce((F.shiftright("_key", _BITS) < F.col("_last")) | (F.col("_key") <= F.col("_cut")), F.lit(False))
    out = out.withColumn("copies", (F.col("_epochs") + F.when(partly, 1).otherwise(0)).cast("int")).where("copies > 0")
    return out.select(*[F.col(o).alias(c) for c, o in own.items() if c not in ("n_tokens", "copies")], "n_tokens", "copies")
