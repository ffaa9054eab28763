"""The trie of shared conversation beginnings, with totals of every subtree.

Conversations that start with the same turns share the nodes of those turns, which is what a cache of prompts can
save. A trie of great height is never walked turn by turn. As in a van Emde Boas layout, it is cut at half its height
into an upper trie and the forest below the cut, and both halves are cut again, down to single turns:

* Going down, every cut names the beginnings above it. A beginning of any length is a few whole halves, so its name
  is made of as many block names as its length has binary digits, for all conversations and lengths at once.
* Going up, tries of height 1, 2, 4 and so on are grafted together in pairs: each lower trie adds its total to the
  nodes above it in the upper one. All tries of one height are grafted in the same pass.

So the number of passes is the logarithm of the longest conversation, and no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiary.operators.vocabulary import assign_doc_index
from topiary.session import checkpoint_root

#: Ids joined to one piece of text before the pieces of a node are hashed one after the other.
_RUN = 50_000


def number_turns(conversations: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, position, turn, characters)``: every turn's place in its conversation from 1, and a digest of role and text.

    Turns come in the order of ``order_col``, null first; equal ones in a fixed order. A null role or text counts as
    an empty one, and repeated rows are repeated turns. Rows are numbered in sorted partitions, so a conversation of
    any length is spread over tasks. An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    row = F.struct(F.col(id_col).cast("bigint").alias("conv_id"), F.col(order_col).alias("order"), digest.alias("turn"), F.length(text).cast("bigint").alias("characters"))
    placed = assign_doc_index(conversations.select(row.alias("row")), "row").select("row.*", "doc_index")
    firsts = placed.groupBy("conv_id").agg(F.min("doc_index").alias("first"))
    return placed.join(firsts, "conv_id").select("conv_id", (F.col("doc_index") - F.col("first") + 1).alias("position"), "turn", "characters")


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _bit(number: Column, k: Column | int) -> Column:
    return F.getbit(number, k if isinstance(k, Column) else F.lit(k)) == 1


def _beginnings(turns: DataFrame, levels: int) -> DataFrame:
    """``(conv_id, depth, node, characters)``: every conversation's beginnings of one turn or more, equal ones by one name."""
    block = turns.select("conv_id", (F.col("position") - 1).alias("block"), F.col("turn").alias("name"))
    blocks = []
    for k in range(levels):
        if k:
            side = F.col("block") % 2
            halves = block.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
                F.max(F.when(side == 0, F.col("name"))).alias("upper"), F.max(F.when(side == 1, F.col("name"))).alias("lower")
            )
            block = halves.where("upper is not null and lower is not null").select("conv_id", "block", _name(F.col("upper"), F.col("lower")).alias("name"))
            block = block.checkpoint()
        # A beginning takes a half only where it goes on below it, or ends with it: always the upper one of its pair.
        blocks.append(block.where(F.col("block") % 2 == 0).withColumn("level", F.lit(k)))
    halves = blocks[0]
    for more in blocks[1:]:
        halves = halves.unionByName(more)
    depth = F.col("position")
    cuts = turns.select("conv_id", depth.alias("depth"), "characters", F.explode(F.filter(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: _bit(depth, k))).alias("level"))
    cuts = cuts.withColumn("block", F.expr("shiftright(depth, level)") - 1)
    parts = cuts.join(halves, ["conv_id", "level", "block"]).groupBy("conv_id", "depth").agg(
        F.max("characters").alias("characters"), F.sort_array(F.collect_list(F.struct("level", "name")), asc=False).alias("parts")
    )
    return parts.select("conv_id", "depth", F.unhex(F.md5(F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["name"])))).alias("node"), "characters")


def _graft(tree: DataFrame, beginnings: DataFrame, levels: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens)``: totals of every subtree from the values of its nodes."""
    known = tree.select("node", "conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), "saved_tokens")
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    paths = beginnings.select("conv_id", "depth", F.col("node").alias("above"))
    for k in range(levels):
        # Roots of the lower tries: their totals are complete, since all that lies below them has been grafted.
        roots = known.where(F.col("depth") % 2 ** (k + 1) == 2**k).groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
        above = F.explode(F.sequence(F.col("depth") - 2**k, F.col("depth") - 1)).alias("depth")
        grafted = roots.select("conv_id", above, "n_leaves", "saved_tokens").join(paths, ["conv_id", "depth"])
        grafted = grafted.groupBy(F.col("above").alias("node"), "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
        known = known.unionByName(grafted.checkpoint())
    return known.groupBy("node").agg(*sums)


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of sorted ``(node, conv_id)`` rows, those of one node joined by commas, up to ``_RUN`` at a time."""
    node, ids, out = None, [], []
    for batch in batches:
        for of, id_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if ids and (of != node or len(ids) == _RUN):
                out.append((node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = of
            ids.append(id_)
        yield _run_rows(out)
        out = []
    yield _run_rows([(node, ids[0], ",".join(map(str, ids)))] if ids else [])


def _run_rows(rows: list[tuple[bytes, int, str]]) -> pa.RecordBatch:
    node, first, ids = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(first, pa.int64()), pa.array(ids, pa.string())], ["node", "first", "ids"])


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's id runs, which follow each other; only one run is in memory at a time."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for of, ids in zip(batch.column(0), batch.column(2), strict=True):
            of = of.as_py()
            if of == node:
                digest.update(b"," + ids.as_py().encode())
                continue
            if digest:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = of, hashlib.sha256(ids.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    last = [(node, digest.hexdigest())] if digest else []
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in last], pa.binary()), pa.array([d for _, d in last], pa.string())], ["node", "ends_sha256"])


def _ends(beginnings: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a digest of the ids of the conversations that end at a node, in rising order."""
    last = beginnings.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = beginnings.join(last, ["conv_id", "depth"]).select("node", "conv_id")
    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_id_runs, "node binary, first bigint, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digest_runs, "node binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations that :func:`number_turns` numbered.

    ``conversations (conv_id)`` names those to include even without turns. Members of a node are the conversations
    that begin with its turns; the root, at depth 0, has them all. The columns:

    * ``conv_id``: smallest member, which with ``depth`` identifies the node; ``parent_conv_id``: the parent's, null for the root
    * ``n_convs``: members; ``n_children``; ``n_leaves``: childless nodes in the subtree, the node itself included
    * ``saved_tokens``: characters of the subtree's turns that need not be read again, as a node's last text is read once for all members
    * ``ends_sha256``: digest of the comma-joined ids of the members that end here

    Without any conversation there is no node either.
    """
    checkpoint_root(turns.sparkSession)
    longest = turns.agg(F.max("position")).first()[0] or 0
    levels = int(longest).bit_length()
    ids = turns.select("conv_id")
    ids = (ids.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"))) if conversations is not None else ids).distinct()
    root = ids.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(b"").alias("node"), F.lit(0).cast("bigint").alias("characters"))
    beginnings = (root.unionByName(_beginnings(turns, levels)) if levels else root).checkpoint()

    nodes = beginnings.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.max("characters").alias("characters")
    )
    above = beginnings.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = nodes.join(above, ["conv_id", "depth"], "left").checkpoint()
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, "parent", "left").join(children.withColumnRenamed("parent", "node"), "node", "left")
    tree = tree.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("characters")).alias("saved_tokens"),
    ).checkpoint()
    totals = _graft(tree, beginnings, levels)
    return tree.drop("saved_tokens").join(totals, "node").join(_ends(beginnings), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    )
