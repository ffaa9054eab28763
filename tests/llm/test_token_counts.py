"""Token counts of whole texts and of every prefix equal the sentencepiece library's."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from topiary.llm import jobs, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: odd spaces, control characters, spellings of special tokens, repeated letters.
ODD = ["Hello world", " Hello  world", "\tx\r\n y ", "", "a\xa0b", "ﬁ ½ ² Å é", "<s>x</s><unk><0x41>", "日本語 😀 \x00", "   ", "▁▁ x▁y", "aaaaaaaaaaa", " " * 37 + "x"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces():
    return token_counts.load_pieces(MODEL)


def test_documents(spark, sf001, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.count_tokens(spark, sf001).collect()}
    sizes = dict(zip(texts, map(len, library.encode(list(texts.values()))), strict=True))
    assert found == {i: (len(t.encode()), sizes[i], sizes[i] > 4096) for i, t in texts.items()}


def test_random_joins_of_pieces(library, pieces):
    rng, counter, names = random.Random(1), token_counts.PrefixCounter(pieces), list(pieces)
    texts = ["".join(rng.choices(names, k=rng.randint(1, 5))) for _ in range(5000)]
    expected = [len(x) for x in library.encode(texts)]
    for text, n in zip(texts, expected, strict=True):
        words = counter.words.findall(token_counts.SPACE + text)
        found = {w: counts[-1] for w, counts in counter.counts(set(words))}
        assert sum(found[w] for w in words) == n


def test_every_prefix_and_cuts_for_budgets(spark, library, pieces):
    docs = spark.createDataFrame([*enumerate(ODD), (99, None), (99, None)], "doc_id bigint, text string").withColumn("n_tokens", F.lit("other"))
    counted = token_counts.count_tokens(docs, pieces, prefixes=True)
    lengths = [token_counts.tokens_of_start(n).alias(f"t{n}") for n in (0, 1, 3, 1000)]
    cuts = [token_counts.characters_within(n).alias(f"c{n}") for n in (0, 2, 1000)]
    rows = counted.select("doc_id", "n_tokens", *lengths, *cuts).collect()
    assert len(rows) == len(docs.collect())
    for row in rows:
        text = ODD[row["doc_id"]] if row["doc_id"] < len(ODD) else ""
        sizes = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert row["n_tokens"] == sizes[-1]
        assert all(row[f"t{n}"] == sizes[min(n, len(text))] for n in (0, 1, 3, 1000))
        assert all(row[f"c{n}"] == max(i for i, s in enumerate(sizes) if s <= n) for n in (0, 2, 1000))


def test_empty_table_and_long_text(spark, library, pieces):
    docs = spark.createDataFrame([(1, "words and " * 50_000 + "x" * 50_000)], "doc_id int, text string")
    assert token_counts.count_tokens(docs.where("false"), pieces).collect() == []
    assert token_counts.count_tokens(docs, pieces).first()["n_tokens"] == len(library.encode(docs.first()["text"]))
