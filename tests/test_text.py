"""Text functions: number stripping, tokenisation against a brute-force UAX #29 segmenter, normalisation."""

from __future__ import annotations

import random

import regex
from pyspark.sql import functions as F

from topiary.functions import text as tx
from topiary.operators import terms as tm
from topiary.sources.tables import read_documents


def uax29_words(text: str | None) -> list[str]:
    """Word segments from the ``regex`` module's Unicode default word boundaries."""
    if text is None:
        return []
    return [
        s
        for s in regex.split(r"(?w)\b", text)
        if regex.search(r"[\p{L}\p{Nd}\p{Ideographic}]", s) and len(s) <= 255
    ]


def test_tokenizer_matches_uax29_on_every_document(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = docs.select(
            tx.lowercase(tx.strip_numbers("text")).alias("t"),
            tm.word_tokens("text").alias("tokens"),
        ).collect()
        bad = [r.t[:80] for r in rows if list(r.tokens) != uax29_words(r.t)]
        assert not bad, bad[:3]


def test_tokenizer_examples(spark):
    cases = {
        "don't u.s.a foo_bar 3.14 e-mail end.next John's": ["don't", "u.s.a", "foo_bar", "3.14", "e", "mail", "end.next", "John's"],
        "中文字 カタカナ ひらがな": ["中", "文", "字", "カタカナ", "ひ", "ら", "が", "な"],
        "café l’homme co­op": ["café", "l’homme", "co­op"],
        "a, b; (c) -- ... !!": ["a", "b", "c"],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: list(r.k) for r in df.select("t", tx.tokenize("t").alias("k")).collect()}
    assert got == cases


def test_word_joints(spark):
    marks = "\u0301" * 7
    cases = {
        f"a{marks}'b 1{marks},2 a{marks}.{marks}b": [f"a{marks}'b", f"1{marks},2", f"a{marks}.{marks}b"],
        'צה"ל ג\' ג\'1 ג"1 ג"': ['צה"ל', "ג'", "ג'", "1", "ג", "1", "ג"],
        'a"b a\' 1.a a.1 a_.b': ["a", "b", "a", "1", "a", "a", "1", "a_", "b"],
        "カ_a カa _カ1_": ["カ_a", "カ", "a", "_カ", "1_"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: list(r.k) for r in df.select("t", tx.tokenize("t").alias("k")).collect()} == cases


# Word_Break classes of the characters in the random texts below; all others are marks.
CLASSES = {"a": "L", "b": "L", "1": "N", "\u05d0": "H", "\u05d1": "H", "カ": "K", "_": "X", ".": "B", ",": "M", ":": "m", "'": "S", '"': "D", " ": "o", "-": "o", "中": "o"}


def _joined(before: str, x: str, y: str, after: str) -> bool:
    """Whether the published rules WB5 to WB13b keep the classes x and y together."""
    letter, middle = set("LH"), set("mBS")
    return (
        (x in "LHN" and y in "LHN")
        or (x in letter and y in middle and after in letter)
        or (before in letter and x in middle and y in letter)
        or (x == "H" and y == "S")
        or (x == "H" and y == "D" and after == "H")
        or (before == "H" and x == "D" and y == "H")
        or (before == "N" and x in "MBS" and y == "N")
        or (x == "N" and y in "MBS" and after == "N")
        or (x == y == "K")
        or (x in "LHNKX" and y == "X")
        or (x == "X" and y in "LHNK")
    )


def _segments(text: str) -> list[str]:
    units = regex.findall("[^\u0301\u00ad][\u0301\u00ad]*|^[\u0301\u00ad]+", text)
    kinds = ["-", *[CLASSES.get(u[0], "o") for u in units], "-", "-"]
    out = [""]
    for i, unit in enumerate(units):
        if i and not _joined(kinds[i - 1], kinds[i], kinds[i + 1], kinds[i + 2]):
            out.append("")
        out[-1] += unit
    return [s for s in out if regex.search(r"[\p{L}\p{Nd}\p{Ideographic}]", s)]


def test_tokenizer_follows_the_rules_on_random_texts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices([*CLASSES, "\u0301", "\u00ad"], k=12)) for _ in range(30_000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    bad = [(r.t, list(r.k), _segments(r.t)) for r in df.select("t", tx.tokenize("t").alias("k")).collect() if list(r.k) != _segments(r.t)]
    assert not bad, (len(bad), bad[:5])


def test_lowercase_ignores_neighbours(spark):
    df = spark.createDataFrame([("ΟΔΟΣ Σ İ ǅ ß",)], "t string")
    assert df.select(tx.lowercase("t"), tx.split_whitespace("t")[0]).first()[:] == ("οδοσ σ i̇ ǆ ß", "οδοσ")


def test_hostile_inputs_do_not_overflow(spark):
    hostile = ["a." * 50_000, "1," * 50_000, "x" * 200_000, "{" * 100_000, "ab'" * 60_000]
    df = spark.createDataFrame([(h,) for h in hostile], "t string")
    sizes = [r.n for r in df.select(F.size(tm.word_tokens("t")).alias("n")).collect()]
    assert sizes == [0, 0, 0, 0, 0]  # every segment is longer than 255 characters or punctuation


def test_normalisation_examples(spark):
    rows = [
        ("In 1,234.56 years", "In years", "in year"),
        ("mp3 player", "mpplayer", "mpplayer"),
        ("H2O", "HO", "ho"),
        ("21st century", "st century", "st centuri"),
        ("This was the cat", "This was the cat", "thi wa the cat"),
        ("John's e-mail", "John's e-mail", "john' e mail"),
        ("cats, cats [1]", "cats, cats []", "cat cat"),
        ("1999", "", ""),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "text string, no_numbers string, normalized string")
    out = tm.normalize_text(df.withColumn("doc_id", F.lit(1)), "text", "norm").select(
        tx.strip_numbers("text").alias("s"), "norm", "no_numbers", "normalized"
    )
    for r in out.collect():
        assert r.s == r.no_numbers
        assert r.norm == r.normalized


def test_stop_words_removed_after_stemming(spark):
    docs = spark.createDataFrame([(1, "This was the cat and THE cats"), (2, ""), (3, None)], "doc_id bigint, text string")
    # made up for the test: a hand-kept list with case, padding and a blank entry
    stops = spark.createDataFrame([(" The", "en", "manual"), ("wa", None, "stemmed"), ("", "en", "manual")], "word string, lang string, source string")
    got = {r.doc_id: list(r.terms) for r in tm.document_terms(docs, stops).collect()}
    assert got == {1: ["thi", "cat", "and", "cat"], 2: []}


def test_split_whitespace_and_stop_words(spark, sf001):
    docs = read_documents(spark, sf001)
    words = docs.select("doc_id", "text", tx.split_whitespace("text").alias("w")).collect()
    for r in words:
        expected = None if r.text is None else [w for w in regex.split(r"[ \t\n\x0b\f\r]+", r.text.lower()) if w]
        assert (None if r.w is None else list(r.w)) == expected


def test_long_stop_lists_use_a_join_with_the_same_result(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    stops = spark.read.parquet(f"{sf0001}/stop_words.parquet")
    inline = {r.doc_id: list(r.terms) for r in tm.document_terms(docs, stops).collect()}
    monkeypatch.setattr(tm, "STOP_LIST_INLINE_LIMIT", 5)
    assert tm.stop_word_list(stops) is None
    joined = {r.doc_id: list(r.terms) for r in tm.document_terms(docs, stops).collect()}
    assert joined == inline
