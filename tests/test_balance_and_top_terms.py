"""Tables are spread only when cores would idle; top terms survive tasks and corpora without terms."""

from __future__ import annotations

from topiary.operators import sketches
from topiary.sources.tables import spread


def test_one_filled_partition_is_spread_and_many_are_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(1000).coalesce(1)).rdd.getNumPartitions() == (cores if cores >= 4 else 1)
    even = spark.range(0, 1000, 1, cores)
    assert "Exchange" not in spread(even)._jdf.queryExecution().executedPlan().toString()


def test_top_terms_with_empty_partitions_and_without_terms(spark):
    rows = [(["b", "a", "a"],), ([],), (None,)]
    terms = spark.createDataFrame(rows, "terms array<string>")
    assert [tuple(r) for r in sketches.approx_top_terms(terms.repartition(8), 2).collect()] == [(1, "a", 2), (2, "b", 1)]
    assert sketches.approx_top_terms(terms.where("terms is null"), 2).collect() == []
