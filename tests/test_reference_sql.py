"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from topiary.plans import documents, reference_sql, wiki

CASES = {
    "strip_numbers": (documents.strip_numbers, reference_sql.STRIP_NUMBERS),
    "lowercase_text": (documents.lowercase_text, reference_sql.LOWERCASE_TEXT),
    "split_whitespace": (documents.split_whitespace, reference_sql.SPLIT_WHITESPACE),
    "remove_stop_words": (documents.remove_stop_words, reference_sql.REMOVE_STOP_WORDS),
    "split_and_filter_words": (documents.split_and_filter_words, reference_sql.SPLIT_AND_FILTER_WORDS),
    "normalize_stop_words": (documents.normalize_stop_words, reference_sql.NORMALIZE_STOP_WORDS),
    "count_documents": (documents.count_documents, reference_sql.COUNT_DOCUMENTS),
    "assign_doc_index": (documents.assign_doc_index, reference_sql.ASSIGN_DOC_INDEX),
    "select_articles": (wiki.select_articles, reference_sql.SELECT_ARTICLES),
    "drop_null_text": (wiki.drop_null_text, reference_sql.DROP_NULL_TEXT),
    "drop_redirects": (wiki.drop_redirects, reference_sql.DROP_REDIRECTS),
    "redirect_targets": (wiki.redirect_targets, reference_sql.REDIRECT_TARGETS),
    "redirect_resolution": (wiki.redirect_resolution, reference_sql.REDIRECT_RESOLUTION),
    "latest_revision_per_page": (wiki.latest_revision_per_page, reference_sql.LATEST_REVISION_PER_PAGE),
    "revision_snapshot_as_of": (wiki.revision_snapshot_as_of, reference_sql.REVISION_SNAPSHOT_AS_OF),
    "upsert_page_edits": (wiki.upsert_page_edits, reference_sql.UPSERT_PAGE_EDITS),
}
TABLES = ["documents", "stop_words", "wiki_pages", "moved_pages", "page_revisions", "page_edits"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    job, sql = CASES[name]
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, path).collect()), key=repr)
    expected = sorted((tuple(_norm(x) for x in r) for r in _duck(path, sql)), key=repr)
    assert len(got) == len(expected)
    assert got == expected
