"""Dump parsing, markup rendering, section outlines, revisions and edits."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pytest
from topiary.operators import articles as ar
from topiary.plans import wiki

# Made up for the test: a small dump with a redirect, empty and missing text, two revisions,
# a talk page mentioning "wtredirect", a malformed page and a truncated last page.
FIXTURE_DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">
<siteinfo><sitename>Fixture</sitename></siteinfo>
<page><title>Cat</title><ns>0</ns><id>1</id>
  <revision><id>11</id><text xml:space="preserve">'''Cats''' hunt &lt;b&gt;mice&lt;/b&gt;.</text></revision></page>
<page><title>Kitty</title><ns>0</ns><id>2</id><redirect title="Cat"/>
  <revision><id>12</id><text xml:space="preserve">#REDIRECT [[Cat]]</text></revision></page>
<page><title>Empty</title><ns>0</ns><id>3</id>
  <revision><id>13</id><text xml:space="preserve"/></revision></page>
<page><title>Missing</title><ns>0</ns><id>4</id>
  <revision><id>14</id></revision></page>
<page><title>007</title><ns>0</ns><id>5</id>
  <revision><id>15</id><text>old</text></revision>
  <revision><id>16</id><text>new</text></revision></page>
<page><title>Talk:Cat</title><ns>1</ns><id>6</id>
  <revision><id>17</id><text>The word wtredirect is only text.</text></revision></page>
<page><title>Blank</title><ns>0</ns><id>9</id>
  <revision><id>20</id><text xml:space="preserve">old text</text></revision>
  <revision><id>21</id><text xml:space="preserve">  \n </text></revision></page>
<page><title>Bad & page</title><ns>0</ns><id>7</id><revision><id>18</id><text>x</text></revision></page>
<page><title>Cut</title><ns>0</ns><id>8</id><revision><id>19</id><text>trunc"""


def _chunks(spark):
    parts = re.split(r"(?=<page>)", FIXTURE_DUMP)
    rows = [(i, "fixture.xml", i, p) for i, p in enumerate(parts)]
    return spark.createDataFrame(rows, "chunk_id bigint, dump_file string, seq int, xml string")


def test_chunk_table_matches_xml_parser(spark, sf001):
    path = f"{sf001}/dump_xml.parquet"
    expected = {}
    for r in spark.read.parquet(path).collect():
        m = re.search(r"(?s)<page(?:\s[^>]*)?>.*?</page>", r.xml)
        try:
            e = ET.fromstring(m.group(0)) if m else None
        except ET.ParseError:
            e = None
        if e is None:
            continue
        revs = e.findall("revision")
        last = revs[-1].find("text") if revs else None
        text = None if last is None or last.get("deleted") is not None else (last.text or "")
        expected[r.chunk_id] = (e.findtext("title"), len(revs), text)
    got = {r.chunk_id: (r.title, r.revision_count, r.text) for r in wiki.read_wiki_dump(spark, sf001).collect()}
    assert got == expected


MARKUP_CASES = [
    ("a <!-- c --> b", "a b"),
    ('a<ref name="n">r</ref> b', "a b"),
    ("a {{t|{{u}}}} b", "a b"),
    ("a {{{p|d}}} b", "a b"),
    ("a {{x|{y}}} b", "a b"),
    ("a [[File:x.png|thumb|see [[y]]]] b", "a b"),
    ("a __NOTOC__ b", "a b"),
    ("a [[Category:X]] b", "a b"),
    ("[[Paris]] [[Paris|the city]] [[cat]]s", "Paris the city cats"),
    ("[http://a.org A] or [http://b.org B]", "[1] or [2]"),
    ("{{t|[http://a.org]}} x [http://b.org]", "x [1]"),
    ("see http://a.org/x", "see http://a.org/x"),
    ("'''Bold''' and ''italic''", "Bold and italic"),
    ("a<BR/>b <span>c</span>", "a\nb c"),
    ("&amp; &#233; &bogus; &lt;b&gt;", "& é &bogus; <b>"),
    ("* one\n** two\n# three", "one\ntwo\nthree"),
    ("i\n== A ==\nx\n=== B ===\ny\n== C ==\nz", "i\n\n1. A\n----\n\nx\n\n1.1. B\n------\n\ny\n\n2. C\n----\n\nz"),
    ("= T =\nx", "T\n-\n\nx"),
    ("p\n\nq", "p\n\nq"),
    ("a\n----\nb", "a\n\nb"),
    ("a   b\nc", "a b c"),
    ("", ""),
    ("a\n{|\n| cell\n|}\nb", "a\n\nb"),
]


def test_section_numbers(spark):
    df = spark.createDataFrame(
        [(1, "== a ==\n=== b ===\n=== c ===\n== d =="), (2, "== a ==\n==== b ====\n=== c ===\n{{t|\n== no ==\n}}\n= top =")],
        "doc_id bigint, text string",
    )
    got = [(r.doc_id, r.position, r.level, r.number, r.title) for r in ar.section_outline(df).orderBy("doc_id", "position").collect()]
    assert got == [
        (1, 0, 2, "1.", "a"), (1, 1, 3, "1.1.", "b"), (1, 2, 3, "1.2.", "c"), (1, 3, 2, "2.", "d"),
        (2, 0, 2, "1.", "a"), (2, 1, 4, "1.1.1.", "b"), (2, 2, 3, "1.1.", "c"), (2, 3, 1, "", "top"),
    ]


def test_titles_keep_their_markup_and_hidden_lines_are_no_headings(spark):
    cases = {
        "== A {{x}} B ==\n== <nowiki>x</nowiki> ==\n== ''C'' [[d|e]] <!-- f --> ==": ["A {{x}} B", "<nowiki>x</nowiki>", "''C'' [[d|e]] <!-- f -->"],
        "{{t}}== A ==\n{{t|\n== B ==\n{{u\n|== C ==\n}}\n== D ==\n}}\n== E ==": ["E"],
        "<div>\n== A ==\n<div class='x'>\n</div>\n== B ==\n</div>\n== C ==\n<ref\nname=x/>\n== D ==": ["C", "D"],
        "<!--\n== A ==\n{{\n-->\n== B ==\n<pre>\n== C ==\n}} </pre>\n\t== D == \n}}": ["B", "D"],
        "<li>\n== A ==\n{{open\n== B ==\r\n== C\u2028c ==\r\n== not {{x\n}} ==\n== D == text": ["A", "B", "C\u2028c"],
        "== A ==\n<!-- never closed\n== B ==": ["A"],
        "": [],
    }
    articles = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id int, text string")
    found = {i: [] for i in range(len(cases))}
    for r in ar.section_outline(articles).orderBy("doc_id", "position").collect():
        assert r.level == 2
        found[r.doc_id].append(r.title)
    assert list(found.values()) == list(cases.values())


def test_raising_as_of_never_removes_a_page(spark, sf001):
    from datetime import datetime, timezone

    pages = []
    for year in (2010, 2015, 2020, 2027):
        rows = wiki.revision_snapshot_as_of(spark, sf001, datetime(year, 1, 1, tzinfo=timezone.utc)).collect()
        pages.append({r.page_id for r in rows})
    assert all(a <= b for a, b in zip(pages, pages[1:]))
    latest = {r.page_id for r in wiki.latest_revision_per_page(spark, sf001).collect()}
    assert pages[-1] == latest
