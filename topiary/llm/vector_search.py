"""Exact search for the vectors with the largest inner products, by buckets of like length.

Vectors are sorted by length and cut into buckets. Scores against the longest vectors give every query a
threshold that its k best must reach. With the longest vector of a bucket, the threshold becomes a least
cosine: a bucket that cannot reach it is skipped. If the least cosine is high, only vectors whose largest
query coordinate lies in the range it allows are multiplied, else those that are long enough. Whatever is
left is verified by its full product, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 8192
QUERY_ROWS = 512

_HITS = "query_id bigint, vec_id bigint, score bigint"


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(rows: pa.Array) -> np.ndarray:
    """Vectors of one list as a matrix; shorter ones are filled up with zeros."""
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _widen(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m


def candidates(q: np.ndarray, v: np.ndarray, lengths: np.ndarray, threshold: float) -> np.ndarray | slice:
    """Positions in a bucket that may reach ``threshold`` with ``q``; ``lengths`` fall."""
    longest, size = lengths[0], float(np.linalg.norm(q))
    if threshold <= 0 or not size or not longest:
        return slice(len(v) if threshold <= 0 else 0)
    cosine = threshold / (size * longest) - 1e-9
    if cosine > 1:
        return slice(0)
    # A vector shorter than threshold / |q| cannot reach it, whatever its direction.
    enough = int(np.searchsorted(-lengths, -(threshold / size) * (1 - 1e-9), "right"))
    if cosine < 0.5:
        return slice(enough)
    at = int(np.abs(q).argmax())
    x = q[at] / size
    spread = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - x**2)) + 1e-9
    low, high = x * cosine - spread, x * cosine + spread
    # The range of the coordinate for which the cosine can be reached; beyond x the upper end opens to 1.
    low, high = (low, 1.0 if x >= cosine else high) if x >= 0 else (-1.0 if -x >= cosine else low, high)
    part = v[:enough, at] / np.maximum(lengths[:enough], 1e-300)
    return np.flatnonzero((part >= low - 1e-9) & (part <= high + 1e-9))


def _search(q_ids: np.ndarray, q: np.ndarray, thresholds: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> list[np.ndarray]:
    """For every query the ``k`` best of a bucket that reach its threshold: query id, vector id, score."""
    width = max(q.shape[1], v.shape[1])
    q, v = _widen(q, width), _widen(v, width)
    real = v.astype(float)
    lengths = np.sqrt((real**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, v, real, lengths = ids[order], v[order], real[order], lengths[order]
    # Products of doubles are exact while they stay below 2**53.
    exact = np.abs(q).max(initial=0) * float(np.abs(v).max(initial=0)) * width < 2**53
    found = []
    for i, own in enumerate(q_ids):
        at = candidates(q[i].astype(float), real, lengths, thresholds[i])
        near = ids[at]
        scores = (real[at] @ q[i].astype(float)).astype(np.int64) if exact else v[at] @ q[i]
        keep = np.flatnonzero((scores >= thresholds[i]) & (near != own))
        if len(keep) > k:
            keep = keep[scores[keep] >= np.partition(scores[keep], len(keep) - k)[len(keep) - k]]
        keep = keep[np.lexsort((near[keep], -scores[keep]))[:k]]
        found.append(np.stack([np.full(len(keep), own), near[keep], scores[keep]]))
    return found


def _tiles(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every (query, bucket); ``queries`` has one row per block and bucket to visit."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in ("q_ids", "q", "least", "ids", "v")}
                least = row["least"].cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                found = _search(row["q_ids"].to_numpy(), _matrix(row["q"]), least, row["ids"].to_numpy(), _matrix(row["v"]), k)
                table = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in table], ["query_id", "vec_id", "score"])

    # Blocks repeated for every bucket are far larger than Spark estimates, so they must not be broadcast.
    return queries.hint("merge").join(buckets, "bucket").select("q_ids", "q", "least", "ids", "v").mapInArrow(search, _HITS)


def _blocks(rows: DataFrame, names: dict[str, str], by: str) -> DataFrame:
    """One row per block: the named columns gathered into lists."""
    gathered = F.collect_list(F.struct(*[F.col(c) for c in names]))
    return rows.groupBy(by).agg(gathered.alias("_b")).select(by, *[F.col(f"_b.{c}").alias(n) for c, n in names.items()])


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products with other vectors.

    Both tables hold ids and integer vectors (see :func:`integer_vector`); rows with a null vector take no part,
    and a row with the query's own id is no result. Ties go to the smaller id; a shorter vector counts as
    filled up with zeros. Queries with fewer than ``k`` others get them all. Other columns are ignored.
    """
    rows = vectors.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    length = F.aggregate("x", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n = rows.count()
    count = max(1, -(-n // bucket_rows))
    # Equal ranges of length, ties parted by id, so that no bucket grows with the number of like vectors.
    ranged = rows.withColumn("l", length).repartitionByRange(count, F.desc("l"), "id")
    buckets = _blocks(ranged.withColumn("bucket", F.spark_partition_id()), {"id": "ids", "x": "v"}, "bucket")
    buckets = buckets.persist()

    asked = queries.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))

    first, last = buckets.agg(F.min("bucket"), F.max("bucket")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def to_visit(blocks: DataFrame, low: int, high: int) -> DataFrame:
        # Exploded even for a single bucket: a constant would turn the join on the bucket into a cross join.
        return blocks.withColumn("bucket", F.explode(F.sequence(F.lit(low), F.lit(high))))

    start = _blocks(asked.withColumn("least", F.lit(None).cast("bigint")), {"id": "q_ids", "x": "q", "least": "least"}, "part")
    best = _tiles(to_visit(start, first, first), buckets, k)
    least = best.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("least"))
    known = asked.join(least, asked["id"] == least["query_id"], "left").select("id", "x", "part", "least")
    every = _blocks(known, {"id": "q_ids", "x": "q", "least": "least"}, "part")
    hits = _tiles(to_visit(every, first, last), buckets, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
