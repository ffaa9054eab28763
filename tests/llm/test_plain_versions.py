"""Operators equal plain Python versions, or the tokenizers library, on the small tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topiary.llm import bpe, jobs, language_model, line_dedup, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_tokens_equal_the_library(texts):
    odd = ["Hello, World! don'T aaa aaaa<|endoftext|>x", "ΟΔΟΣ İ é", "a\x1cb​c\x85d", "x" * 3000, "<|ENDOFTEXT|>", "½ ² 123"]
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    cases = odd + list(texts.values())
    for text, ids in zip(cases, bpe.Encoder(bpe.load_vocabulary(VOCABULARY)).encode(cases), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_known_chunks_are_not_encoded_again(monkeypatch):
    encoder, asked = bpe.Encoder(bpe.load_vocabulary(VOCABULARY)), []
    merge = bpe.encode_words
    monkeypatch.setattr(bpe, "encode_words", lambda words, v: asked.extend(words) or merge(words, v))
    first, again = encoder.encode(["one two<|endoftext|>"]), encoder.encode(["two one", "three one"])
    assert sorted(asked) == sorted([b"one", b"two", b" <|endoftext|>", b"three"])
    monkeypatch.setattr(bpe, "_KNOWN_CHARACTERS", 0)  # everything known is forgotten first
    assert [x.tolist() for x in encoder.encode(["two one", "three one"])] == [x.tolist() for x in again]
    assert first[0].tolist()[:2] == again[0].tolist()[::-1]


def test_near_duplicates_equal_all_pairs(spark, sf0001, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(_fold(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and (n := len(sets[a] & sets[b])) and 100 * n >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jobs.find_near_duplicates(spark, sf0001).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (group[i], len(sets[i])) for i in sets}


def test_repeated_window_words(spark, sf0001, texts):
    for row in jobs.judge_quality(spark, sf0001).collect():
        w = WORD.findall(texts[row["doc_id"]])
        windows = list(zip(w, w[1:], w[2:], strict=False))
        count = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(w), len(covered))


def test_nearest_vectors(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    ids = np.array([r["vec_id"] for r in rows])
    table = np.floor(256 * np.array([r["embedding"] for r in rows], float)).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = table @ table[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(ids[q], n + 1, ids[i], scores[i]) for n, i in enumerate(best)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, sf0001).collect()} == expected


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_queries_repeated_for_every_bucket_are_not_broadcast(spark):
    queries = spark.createDataFrame([(0, [1], [[1, 2]], [None])], "bucket int, q_ids array<bigint>, q array<array<bigint>>, least array<bigint>")
    buckets = spark.createDataFrame([(0, [1, 2], [[1, 2], [3, 4]])], "bucket int, ids array<bigint>, v array<array<bigint>>")
    found = vector_search._tiles(queries, buckets, 5)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 11)]
    assert "strategy=merge" in found._jdf.queryExecution().optimizedPlan().toString()


def test_line_automaton_and_signatures():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        edits = int(rng.integers(1, 4))
        a = bytes(rng.choice(list(b"ab c"), rng.integers(edits + 2, 20)).tolist())
        b = bytearray(a)
        for _ in range(rng.integers(0, edits + 2)):
            at = int(rng.integers(0, len(b)))
            b[at : at + int(rng.integers(0, 2))] = b"z" * int(rng.integers(0, 2))
        b = bytes(b)
        near = _distance(a, b) <= edits
        assert line_dedup.within(a, b, edits) == near
        short, long = sorted((a, b), key=len)
        if near and len(short) > edits:
            assert set(line_dedup.signatures(short, edits)[0]) & set(line_dedup.signatures(long, edits)[1])


@pytest.mark.parametrize("job", [jobs.score_quality, jobs.identify_languages])
def test_held_out_accuracy(spark, sf001, job):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    column = "lang_pred"
    if job is jobs.score_quality:
        truth, column = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}, "predicted"
    hits = [truth[r["doc_id"]] == r[column] for r in job(spark, sf001).collect() if r["held_out"] and truth.get(r["doc_id"]) is not None]
    assert np.mean(hits) >= 0.95


def _plain_scores(texts, learn, order, mass):
    """A dictionary of counts and one recursive formula."""
    tokens = {i: ["<start>", *WORD.findall(_fold(t)), "<end>"] for i, t in texts.items()}
    counts = Counter(tuple(w[i : i + k]) for d, w in tokens.items() if d in learn for k in range(1, order + 1) for i in range(len(w) - k + 1))
    words = {g[0]: c for g, c in counts.items() if len(g) == 1 and g[0] != "<start>"}
    total, once, twice = sum(words.values()), sum(c == 1 for c in words.values()), sum(c == 2 for c in words.values())
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))

    def p(history, word):
        if not history:
            return (words[word] - discount) / total if word in words else discount * len(words) / total
        if counts[history] < (1 if len(history) == 1 else 2):
            return p(history[1:], word)
        return (counts[*history, word] + mass * p(history[1:], word)) / (counts[history] + mass)

    return {d: sum(math.log10(p(tuple(w[max(0, i - order + 1) : i]), w[i])) for i in range(1, len(w))) for d, w in tokens.items()}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_automaton_equals_a_dictionary_of_counts(spark, order):
    rng = np.random.default_rng(order)
    # Made-up texts: few words, so that long sequences repeat; one is longer than a run, one empty and one null.
    texts = {i: " ".join(rng.choice(list("abcdeFGh"), rng.integers(1, 40))) for i in range(60)}
    texts |= {60: " ".join(rng.choice(list("abcxyz"), 3000)), 61: "", 62: None, 63: texts[1], 64: "never seen words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    expected = _plain_scores({i: t or "" for i, t in texts.items()}, {i for i in texts if i % 4}, order, 10.0)
    for block_bytes in (1000, 1 << 20):
        found = language_model.score_texts(docs, F.col("doc_id") % 4 != 0, order=order, block_bytes=block_bytes)
        assert {r["doc_id"]: r["score"] for r in found.collect()} == pytest.approx(expected)


def test_word_triples_beat_pairs_and_single_words_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    triples = [r for r in jobs.score_likelihood(spark, sf001).collect() if r["held_out"]]
    pairs = language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, order=2).where("not learned")
    assert sum(r["score"] for r in triples) > pairs.agg(F.sum("score")).first()[0] > sum(r["base_score"] for r in triples)


def test_mixture_reaches_its_targets(spark, sf001):
    rows = jobs.mix_documents(spark, sf001).collect()
    total = sum(r["n_tokens"] * r["copies"] for r in rows)
    english = sum(r["n_tokens"] * r["copies"] for r in rows if (r["domain"], r["lang"]) == ("long", "en"))
    assert abs(english / total - 0.375) < 0.05


def _plain_components(lines: list[bytes], edits: int, min_bytes: int) -> list[int]:
    """Each line's component, found by comparing every two lines."""
    component = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if line_dedup.within(b, a, line_dedup.allowance(min(len(a), len(b)), edits, min_bytes)):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    return component


def test_links_by_rarest_pieces_equal_all_comparisons():
    rng = random.Random(5)
    for edits in (1, 2):
        words = [bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(12)]
        lines = [b" ".join(rng.choices(words, k=rng.randint(4, 7))) for _ in range(150)]
        for line in rng.choices(lines, k=150):
            changed = bytearray(line)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choice([b"", b"x", b"a"])
            lines.append(bytes(changed))
        lines = sorted({x for x in lines if len(x) >= 12}, key=lambda x: rng.random())
        label = list(range(len(lines)))
        links = line_dedup.link(lines, edits, 12)
        for i, j in links:
            assert label[i] != label[j]
            label = [label[j] if c == label[i] else c for c in label]
        plain = _plain_components(lines, edits, 12)
        assert len(set(zip(label, plain, strict=True))) == len(set(label)) == len(set(plain)) < len(lines)


def test_repeated_lines_equal_all_comparisons(spark):
    rng = random.Random(6)
    words = ["red", "green", "blue", "house", "tree", "é"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(400)]
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, 400, 4)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_lines(table).collect()}
    distinct = list(dict.fromkeys(x.encode() for x in lines))
    long = [x for x in distinct if len(x) >= line_dedup.MIN_BYTES]
    component = dict(zip(long, _plain_components(long, 2, line_dedup.MIN_BYTES), strict=True))
    seen, expected = set(), {}
    for id_, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            key = component.get(line.encode(), line)
            if key not in seen:
                kept.append(line)
            seen.add(key)
        expected[id_] = ("\n".join(kept), 4 - len(kept))
    assert found == expected
