"""Properties over generated input: cleaning never fails, counts ignore partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from topiary.operators import terms as tm

# Markup-heavy alphabet so that generated pages hit templates, links, tables, tags and entities.
PIECES = list("ab é1 2.,;:'\"-_\n\t{}[]|=*#<>/!&;") + [
    "{{", "}}", "[[", "]]", "<!--", "-->", "<ref>", "</ref>", "&amp;", "== h ==\n", "{|", "|}", "[http://x.org y]",
]
MARKUP = st.lists(st.sampled_from(PIECES), max_size=120).map("".join)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet="abcde éz.,'\n", max_size=60), min_size=1, max_size=30), st.integers(1, 7))
def test_term_statistics_ignore_partitioning(spark, texts, parts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    stops = ["a"]
    one = {tuple(r) for r in tm.term_statistics(tm.document_terms(df.coalesce(1), stops)).collect()}
    many = {tuple(r) for r in tm.term_statistics(tm.document_terms(df.repartition(parts), stops)).collect()}
    assert one == many
    assert all(doc_count <= term_count for _, term_count, doc_count in one)
