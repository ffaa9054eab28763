"""Streaming jobs equal their batch counterparts across restarts; sketches stay within their bounds."""

from __future__ import annotations

from collections import Counter

from topiary.operators import sketches
from topiary.operators import terms as tm
from topiary.plans import documents


def test_sketches_within_bounds(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    stops = spark.read.parquet(f"{sf001}/stop_words.parquet")
    terms = tm.document_terms(docs, stops).cache()
    rows = terms.collect()
    counts = Counter(t for r in rows for t in r.terms)
    total = sum(counts.values())
    # A small capacity forces the summaries to shed counters, so the bound is really exercised.
    top = sketches.approx_top_terms(terms.repartition(5), 100, capacity=2_000).collect()
    assert len({r.term for r in top}) == len(top) <= 100
    for r in top:
        assert abs(r.estimated_count - counts[r.term]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[99]
    must = {t for t, c in counts.items() if c > hundredth + 0.002 * total}
    assert must <= {r.term for r in top}
    distinct = sketches.approx_distinct_terms(terms).collect()[0].distinct_terms
    assert abs(distinct - len(counts)) <= 0.05 * len(counts)
    lengths = sorted(len(r.terms) for r in rows)
    n = len(lengths)
    for r in sketches.approx_length_quantiles(terms).collect():
        ranks = [i for i, v in enumerate(lengths) if v == r.term_count]
        assert ranks and min(abs(i - r.quantile * n) for i in ranks) <= 0.01 * n + 1
    terms.unpersist()


def _write_in_parts(spark, source, target, table, parts):
    """Copy a table as a folder of ``parts`` Parquet files (one file per part)."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(f"{target}/{table}.parquet")


def test_stored_table_survives_replays_and_stays_small(spark, tmp_path):
    from topiary.streaming.stored import StoredTable

    schema = "term string, n bigint"
    table = StoredTable(str(tmp_path / "t"), schema, schema, lambda a, b: a.unionByName(b).groupBy("term").agg({"n": "sum"}).toDF("term", "n"), fold_every=2)
    assert table.read(spark).collect() == []
    total = Counter()
    for batch_id in range(9):
        rows = [(t, batch_id + 1) for t in ("a", "b", f"c{batch_id}")] if batch_id != 4 else []
        for _ in range(1 + batch_id % 3):  # some batches are stored again, as after a crash
            table.add(spark.createDataFrame(rows, schema), batch_id)
        total.update(dict(rows))
        assert {r.term: r.n for r in table.read(spark).collect()} == total
    assert len(list((tmp_path / "t").iterdir())) == 2 + 4


def _months(spark, folder, size):
    """Vocabulary changes from the whole feed at once, month by month."""
    feed = spark.read.parquet(f"{folder}/article_feed.parquet").dropDuplicates(["feed_id"])
    found = {r.feed_id: r.terms for r in tm.document_terms(feed, spark.read.parquet(f"{folder}/stop_words.parquet"), id_col="feed_id").collect()}
    months: dict = {}
    for r in feed.select("feed_id", "received_ts").collect():
        months.setdefault(r.received_ts.date().replace(day=1), Counter()).update(found.get(r.feed_id, []))
    total, before, changes = Counter(), {}, set()
    for month in sorted(months):
        total.update(months[month])
        now = {t: i for i, t in enumerate(sorted(total, key=lambda t: (-total[t], t))[:size])}
        changes |= {(month, t, "entered", now[t], total[t]) for t in now.keys() - before.keys()}
        changes |= {(month, t, "left", before[t], total[t]) for t in before.keys() - now.keys()}
        before = now
    return changes
