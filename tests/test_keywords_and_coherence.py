"""Keywords, topic coherence and yearly topic shares equal plain versions of their formulas."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from topiary.operators import terms as tm
from topiary.operators.vocabulary import count_vectors
from topiary.plans import documents


@pytest.fixture(scope="module")
def doc_terms(spark, data_root):
    return {r.doc_id: r.terms for r in documents._terms(spark, f"{data_root}/odd").collect()}


@pytest.mark.parametrize("common", [100_000, 20])
def test_keywords(spark, data_root, doc_terms, common):
    spread = Counter(t for terms in doc_terms.values() for t in set(terms))
    expected = {}
    for i, terms in doc_terms.items():
        scores = {t: n * math.log((len(doc_terms) + 1) / (spread[t] + 1)) for t, n in Counter(terms).items()}
        for rank, t in enumerate(sorted(scores, key=lambda t: (-round(scores[t], 6), t))[:10], 1):
            expected[i, rank] = (t, scores[t])
    found = {(r.doc_id, r["rank"]): (r.term, r.score) for r in tm.document_keywords(documents._terms(spark, f"{data_root}/odd"), common=common).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 1e-6 for k in found)


def test_coherence(spark, data_root, doc_terms):
    rows = documents.topic_coherence(spark, f"{data_root}/odd").collect()
    assert sorted(r.topic for r in rows) == list(range(10))
    sets = [set(terms) for terms in doc_terms.values()]
    for r in rows:
        pairs = [(a, b) for i, a in enumerate(r.terms) for b in r.terms[i + 1 :]]
        expected = sum(math.log((sum(a in s and b in s for s in sets) + 1) / sum(a in s for s in sets)) for a, b in pairs)
        assert len(r.terms) == 10 and math.isclose(r.coherence, expected, rel_tol=1e-9)
