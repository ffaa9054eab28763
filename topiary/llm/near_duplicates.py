"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes the set of its word shingles, and 256 minima of random hashes over that set. Texts with
   equal sets are one class from here on, however many there are.
2. Bands of minima bring together classes that may be alike: classes with an equal band, and theirs in turn, form
   a neighbourhood. Bands are as long as they can be while two texts at the threshold share one with a probability
   of 0.99996.
3. Inside a neighbourhood, two bits of each minimum, packed into 64 bytes, give an estimate of the similarity by
   counting equal bits, corrected for chance. Pairs far below the threshold end here; the others are compared on
   their full shingle sets. A pair already linked through others is not compared again.

A neighbourhood beyond ``TILE_ROWS`` is cut into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiary.llm.components import connected_components
from topiary.llm.tokens import mix, text_pieces, tokenize
from topiary.session import checkpoint_root

MISSED = 0.00004
TILE_ROWS = 1500
PIECE_BYTES = 1 << 20

_MINIMA = 256
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, _MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, _MINIMA, dtype=np.uint64)
_PAIR_BITS = np.uint64(0x5555555555555555)
_STEP = np.uint64(0x9E3779B97F4A7C15)

# An estimate from 256 minima is off by 0.03 (one standard deviation), so five of them are allowed for.
_SLACK = 0.15


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words; of a shorter text, all of it as one."""
    tokens = tokenize(texts, PIECE_BYTES)
    h, starts = tokens.hashes, tokens.starts
    runs = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * _STEP + h[k : len(h) - width + 1 + k]
    runs = mix(runs)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = mix(np.array([whole]) * _STEP + x)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every random hash over a non-empty set."""
    best = np.full(_MINIMA, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        best = np.minimum(best, (shingles[i : i + 1024, None] * _FACTORS + _OFFSETS).min(axis=0))
    return best >> np.uint64(32)


def pack(values: np.ndarray) -> np.ndarray:
    """The two low bits of every minimum, 32 of them to a 64-bit word."""
    bits = (values & np.uint64(3)).reshape(-1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))
    return np.bitwise_or.reduce(bits, axis=1)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to each of many: the share of equal pairs of bits, less chance hits."""
    x = one ^ many
    unequal = np.bitwise_count((x | (x >> np.uint64(1))) & _PAIR_BITS).sum(axis=1)
    return (1 - unequal / _MINIMA - 0.25) / 0.75


def bands_and_rows(percent: int) -> tuple[int, int]:
    """How many bands of how many minima miss a pair at the threshold with a probability of ``MISSED`` at most.

    Below 4 percent no division of the minima does, and every one is a band of its own.
    """
    fit = [n for n in range(1, _MINIMA + 1) if (1 - (percent / 100) ** n) ** (_MINIMA // n) <= MISSED]
    rows = max(fit, default=1)
    return _MINIMA // rows, rows


def _digest(width: int, percent: int):
    n_bands, rows = bands_and_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 1, PIECE_BYTES):
                sets = shingle_sets(piece.column(1), width)
                bands, packed, keys = [], [], []
                for s in sets:
                    if not len(s):
                        bands.append(None)
                        packed.append(None)
                        keys.append(None)
                        continue
                    m = minima(s)
                    bands.append(mix((m[: n_bands * rows].reshape(n_bands, rows) * _FACTORS[:rows]).sum(axis=1, dtype=np.uint64)).view(np.int64))
                    packed.append(pack(m).tobytes())
                    # 128 bits that stand for the whole set.
                    keys.append(np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                    ["id", "n_shingles", "key", "bands", "packed"],
                )

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 1, PIECE_BYTES):
                sets = pa.array([s.tobytes() for s in shingle_sets(piece.column(1), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column(0), sets], ["id", "shingles"])

    return run


def link(ids: np.ndarray, packed: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all members connected by a similarity of ``percent`` or more, one fewer than members at most.

    Similarity is the size of the intersection over that of the union, compared in whole numbers.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    label, out = np.arange(len(ids)), []
    marked = np.zeros(len(values), np.int64)
    for i in range(1, len(ids)):
        own = codes[starts[i] : starts[i] + sizes[i]]
        near = np.flatnonzero(estimate(packed[i], packed[:i]) >= percent / 100 - _SLACK)
        small, large = np.minimum(sizes[near], sizes[i]), np.maximum(sizes[near], sizes[i])
        near = near[100 * small >= percent * large]
        marked[own] = 1
        for k in range(0, len(near), 256):  # a bounded number of sets at once
            part = near[k : k + 256]
            part = part[label[part] != label[i]]
            if not len(part):
                continue
            n = sizes[part]
            ends = np.cumsum(n)
            at = np.repeat(starts[part] - (ends - n), n) + np.arange(ends[-1])
            common = np.add.reduceat(marked[codes[at]], ends - n)
            for j in part[100 * common >= percent * (n + sizes[i] - common)]:
                if label[j] != label[i]:
                    out.append((int(ids[i]), int(ids[j])))
                    label[label == label[j]] = label[i]
        marked[own] = 0
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)``: the group of near duplicates that each document belongs to.

    Documents are linked if their sets of ``width``-word shingles have a similarity of ``percent`` / 100 or more,
    and a group is everything reachable through links, named by its smallest id. Null texts and texts without
    words have no shingles and stand alone. Ids are integers; rows that repeat an id come back once each, in one
    group. An empty table gives an empty result, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    digests = texts.mapInArrow(_digest(width, percent), "id bigint, n_shingles bigint, key binary, bands array<bigint>, packed binary").checkpoint()

    # One document stands for all with the same shingles.
    classes = digests.where(F.col("key").isNotNull()).groupBy("key").agg(F.min(F.struct("id", "bands", "packed")).alias("first"))
    classes = classes.select("key", "first.*").checkpoint()
    members = classes.select("id", F.posexplode("bands").alias("band", "value"))
    leaders = members.groupBy("band", "value").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = members.join(leaders, ["band", "value"]).select(F.col("id").alias("a"), F.col("leader").alias("b"))
    near = connected_components(meeting).select(F.col("node").alias("id"), F.col("component").alias("area")).checkpoint()

    areas = near.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"))
    placed = near.join(areas, "area").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("one"), F.greatest(p, "part").alias("two")))
    shingles = texts.join(near, "id", "left_semi").mapInArrow(_shingles(width), "id bigint, shingles binary")
    tiles = placed.select("id", "area", F.explode(others).alias("tile")).join(classes.select("id", "packed"), "id").join(shingles, "id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        packed = np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint64).reshape(len(table), -1)
        found = link(table["id"].to_numpy(), packed, [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    links = tiles.select("area", "tile", "id", "packed", "shingles").groupBy("area", "tile").applyInArrow(compare, schema)
    groups = connected_components(links)

    # Only documents that share their shingles or a link need to look up their group.
    shared = digests.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    named = shared.join(groups, shared["id"] == groups["node"], "left").where("n > 1 or component is not null")
    named = named.select("key", F.coalesce("component", "id").alias("group"))
    out = digests.join(named, "key", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("group", "id").alias("component_id"))
