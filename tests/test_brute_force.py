"""Jobs without reference SQL, compared with plain-Python computations over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import regex

from topiary.functions.porter import porter_stem
from topiary.operators import terms as tm
from topiary.plans import documents

NUMBER = re.compile(r"[0-9]+(?:[.,][0-9]+)*[ \t\n\x0b\f\r]*")


def words(text: str) -> list[str]:
    """UAX #29 word segments with a letter, digit or ideograph, at most 255 characters."""
    return [s for s in regex.split(r"(?w)\b", text) if regex.search(r"[\p{L}\p{Nd}\p{Ideographic}]", s) and len(s) <= 255]


def brute_terms(spark, folder):
    stops = {r.word for r in tm.normalize_stop_words(spark.read.parquet(f"{folder}/stop_words.parquet")).collect()}
    out = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        if r.text is None:
            continue
        stems = [porter_stem(w) for w in words(NUMBER.sub("", r.text).lower())]
        out[r.doc_id] = (r.lang, [s for s in stems if s not in stops])
    return out


def test_text_jobs(spark, sf0001):
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokens = {r.doc_id: list(r.tokens) for r in documents.tokenize_words(spark, sf0001).collect()}
    stems = {r.doc_id: list(r.stems) for r in documents.stem_tokens(spark, sf0001).collect()}
    normal = {r.doc_id: r.text for r in documents.normalize_text(spark, sf0001).collect()}
    for doc_id, text in rows.items():
        assert tokens[doc_id] == (words(text) if text else [])
        assert stems[doc_id] == ([porter_stem(w) for w in words(text.lower())] if text else [])
        expected = None if text is None else " ".join(porter_stem(w) for w in words(NUMBER.sub("", text).lower()))
        assert normal[doc_id] == expected


def test_term_jobs(spark, sf0001):
    terms = brute_terms(spark, sf0001)
    got = {r.doc_id: list(r.terms) for r in documents.distinct_doc_terms(spark, sf0001).collect()}
    assert got == {d: list(dict.fromkeys(ts)) for d, (_, ts) in terms.items()}

    by_lang = defaultdict(lambda: [0, 0, set()])
    counts = defaultdict(Counter)
    for lang, ts in terms.values():
        by_lang[lang][0] += 1
        by_lang[lang][1] += len(ts)
        by_lang[lang][2].update(ts)
        counts[lang].update(ts)
    got = {r.lang: (r.documents, r.term_occurrences, r.distinct_terms) for r in documents.corpus_stats_by_language(spark, sf0001).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in by_lang.items()}

    top = defaultdict(list)
    for r in documents.top_terms_per_language(spark, sf0001).collect():
        top[r.lang].append((r.rank, r.term, r.term_count))
    for lang, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(top[lang]) == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]

    occurrences = Counter(t for _, ts in terms.values() for t in ts)
    vocabulary = {t for t, _ in sorted(occurrences.items(), key=lambda kv: (-kv[1], kv[0]))[:20000]}
    empty = {r.doc_id: r.term_occurrences for r in documents.empty_documents(spark, sf0001).collect()}
    assert empty == {d: len(ts) for d, (_, ts) in terms.items() if not set(ts) & vocabulary}


def test_stem_dictionary(spark, sf0001):
    occ, docs = Counter(), Counter()
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        if r.text is None:
            continue
        ws = words(NUMBER.sub("", r.text).lower())
        occ.update(ws)
        docs.update(set(ws))
    got = {r.word: (r.stem, r.occurrences, r.documents) for r in documents.stem_dictionary(spark, sf0001).collect()}
    assert got == {w: (porter_stem(w), occ[w], docs[w]) for w in occ}
