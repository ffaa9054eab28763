"""Redirects are followed to their end, and article ranks solve the equations that define them."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiary.operators import links
from topiary.plans import wiki

SCHEMA = "doc_id bigint, title string, text string"


def _redirects(spark, rows):
    return {r["doc_id"]: tuple(r)[2:] for r in links.resolve_redirects(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_ends_of_redirects(spark):
    rows = [
        (1, "A", "#REDIRECT [[B]]"), (2, "B", " #redirect: [[ C#part|label]]"), (3, "C", "text"), (4, "C", "#REDIRECT [[A]]"),
        (5, "D", "#REDIRECT [[Nowhere]]"), (6, "E", "#REDIRECT [[D]]"), (7, "F", "#REDIRECT [[C"), (8, "G", "#REDIRECT [[G]]"),
        (9, "H", None), (10, "I", "#REDIRECT [[H]]"), (11, "J", "see #REDIRECT [[A]]"), (12, "K", "#REDIRECT [[#top]]"),
    ]
    assert _redirects(spark, rows) == {
        1: ("resolved", 3, "C", 2, None), 2: ("resolved", 3, "C", 1, None), 4: ("resolved", 3, "C", 3, None),
        5: ("missing", None, "Nowhere", None, None), 6: ("missing", None, "Nowhere", None, None), 7: ("missing", None, None, None, None),
        8: ("cycle", None, None, None, 8), 10: ("resolved", 9, "H", 1, None), 12: ("missing", None, "", None, None),
    }
    assert _redirects(spark, rows[2:3]) == {}


def test_long_chains_and_cycles(spark):
    # A chain of 300 into an article, and one of 100, with the smallest ids, into a cycle of 37.
    chain = [(1000 + i, f"c{i}", f"#REDIRECT [[c{i + 1}]]") for i in range(300)] + [(5000, "c300", "end")]
    tail = [(i, f"t{i}", f"#REDIRECT [[t{i + 1}]]") for i in range(100)]
    cycle = [(100 + i, f"t{100 + i}", f"#REDIRECT [[t{100 + (i + 1) % 37}]]") for i in range(37)]
    found = _redirects(spark, chain + tail + cycle)
    assert all(found[1000 + i] == ("resolved", 5000, "c300", 300 - i, None) for i in range(300))
    assert all(found[i] == ("cycle", None, None, None, 100) for i in range(137))


def test_link_titles(spark):
    texts = ["[[A]] x [[ B b |c]] [[D#e]]", "[one] [[A [[B]] ]", "[[open", "[[a|b]] [[open", None, "", "[[[A]]"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = [r[0] for r in table.orderBy("i").select(links.link_titles("text")).collect()]
    assert found == [["A", "B b", "D"], ["B"], [], ["a"], [], [], ["A"]]


@pytest.mark.parametrize("links_per_part", [100_000, 2])
def test_ranks_solve_their_equations(spark, data_root, links_per_part):
    articles = wiki._moved_articles(spark, f"{data_root}/sf0.01")
    found = links.rank_articles(articles, links_per_part=links_per_part).collect()
    place = {r["doc_id"]: i for i, r in enumerate(found)}
    n = len(found)
    matrix = np.zeros((n, n))
    for source, target in links.article_links(articles).collect():
        matrix[place[target], place[source]] = 1
    assert [r["in_links"] for r in found] == matrix.sum(axis=1).tolist()
    assert [r["out_links"] for r in found] == matrix.sum(axis=0).tolist()
    matrix[:, matrix.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(np.eye(n) - 0.85 * matrix / matrix.sum(axis=0), np.full(n, 0.15 / n))
    assert np.allclose([r["rank"] for r in found], expected, rtol=1e-8)
    assert n == articles.where("text is null or not text rlike '(?i)^\\\\s*#redirect\\\\s*:?\\\\s*\\\\[\\\\['").count()


def test_ranks_are_not_broadcast_in_every_pass(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "a", "[[b]]"), (2, "b", "[[a]] [[c]]"), (3, "c", "")], "doc_id bigint, title string, text string")
    plans, checkpoint = [], type(pages).checkpoint
    monkeypatch.setattr(type(pages), "checkpoint", lambda df, *a: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpoint(df, *a))
    links.rank_articles(pages)
    passes = [p for p in plans if "passed" in p]
    assert passes and all(len(re.findall(r"\bJoin (?:Inner|LeftOuter)", p)) == p.count("strategy=merge") == 2 for p in passes)


def test_links_between_articles(spark):
    rows = [
        (1, "A", "[[B]] [[B|again]] [[A]] [[R]] [[Gone]] [[Loop]]"), (2, "B", None), (3, "C", "[[Twice]]"), (4, "R", "#REDIRECT [[S]]"),
        (5, "S", "#REDIRECT [[C]]"), (6, "Loop", "#REDIRECT [[Loop]]"), (7, "Twice", "x"), (8, "Twice", "#REDIRECT [[A]]"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("other"))
    assert {tuple(r) for r in links.article_links(table).collect()} == {(1, 2), (1, 3), (3, 7)}
    assert links.rank_articles(table.where("false")).collect() == []
    alone = links.rank_articles(table.where("doc_id = 2")).first()
    assert (alone["in_links"], alone["out_links"], round(alone["rank"], 12)) == (0, 0, 1.0)
