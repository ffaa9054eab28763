"""Language identification by words first, and by ever shorter character n-grams for unseen words.

A known word adds its log frequency in each language. An unseen word is scored by its longest character
n-grams that the model knows; only if it knows none of one length are shorter ones tried.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from topiary.llm.tokens import text_pieces

UNDETERMINED = "und"
LONGEST_GRAM = 4
_MIN_PIECE = 1 << 20
# Listing the letters makes the search about twice as fast as describing them by classes of characters. Beyond
# U+FFFF, where a list would slow it down again, every character is taken for a letter at first.
_WORD = re.compile(f"[{''.join(c for c in map(chr, range(1 << 16)) if c.isalpha())}\U00010000-\U0010ffff]+")


def words(text: str | None) -> list[str]:
    """Runs of letters, lower-cased."""
    text = text.lower() if text else ""
    found = _WORD.findall(text)
    if text.isascii() or all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams(word: str, n: int) -> list[str]:
    """The word's character n-grams, its ends marked by spaces; single characters are unmarked."""
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(max(1, len(marked) - n + 1))]


def _grams_column(n: int) -> Column:
    """:func:`grams` of the column ``word``, as an expression."""
    marked = F.concat(F.lit(" "), "word", F.lit(" ")) if n > 1 else F.col("word")
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))


@dataclass
class LanguageModel:
    """Log frequencies per language (columns in the order of ``languages``) of words and of n-grams by length."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, np.ndarray]
    grams: list[dict[str, np.ndarray]]

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row of scores per word; words without any known n-gram score 0 in all languages."""
        out = np.zeros((len(words), len(self.languages)))
        found = list(map(self.words.get, words))
        known = [i for i, s in enumerate(found) if s is not None]
        if known:
            out[known] = np.concatenate([found[i] for i in known]).reshape(len(known), -1)
        unseen = [i for i, s in enumerate(found) if s is None]
        for n in range(LONGEST_GRAM, 0, -1):
            unseen = _fill(out, unseen, [grams(words[i], n) for i in unseen], self.grams[n - 1])
        return out


def _fill(out: np.ndarray, rows: list[int], items: list[list[str]], table: dict[str, np.ndarray]) -> list[int]:
    """Set each row to the mean score of its items that ``table`` knows; return the rows without any."""
    found = [[s for s in map(table.get, own) if s is not None] for own in items]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    hit = sizes > 0
    if hit.any():
        starts = np.cumsum(sizes[hit]) - sizes[hit]
        scores = np.concatenate(list(chain.from_iterable(found))).reshape(-1, out.shape[1])
        out[np.array(rows)[hit]] = np.add.reduceat(scores, starts, axis=0) / sizes[hit][:, None]
    return [row for row, known in zip(rows, hit.tolist(), strict=True) if not known]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_pieces(batch, 1, 4 * _MIN_PIECE):
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                counts[lang].update(words(text))
            rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            if rows:
                columns = [pa.array(x) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def train(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", word_share: float = 2e-5, gram_share: float = 1e-4
) -> LanguageModel:
    """Learn word and n-gram frequencies of every language from all rows with a language.

    A word is kept if it makes up ``word_share`` of a language's words, an n-gram likewise, so a language has
    at most ``1 / word_share`` words and ``1 / gram_share`` n-grams of each length in the model, whatever the
    corpus. Rows without a language or text teach nothing; without any words, the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counted = labelled.select(F.col(lang_col), F.col(text_col)).mapInArrow(_count, "lang string, word string, n bigint")
    table = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    try:
        totals = {r["lang"]: r["n"] for r in table.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        if not totals:
            return LanguageModel([], np.zeros(0), {}, [{} for _ in range(LONGEST_GRAM)])
        languages = sorted(totals)

        def model_rows(counts: DataFrame, share: float) -> dict[str, np.ndarray]:
            sums = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
            least = F.create_map(*chain.from_iterable((F.lit(k), F.lit(share * v)) for k, v in sums.items()))
            frequent = counts.where(F.col("n") >= least[F.col("lang")]).select("word").distinct()
            rows = counts.join(frequent, "word").collect()
            # Languages that lack an item all get half a count in the largest one, so that little text is no advantage.
            floor = np.full(len(languages), math.log(0.5 / (max(sums.values()) + 1)))
            out: dict[str, np.ndarray] = {}
            for row in rows:
                at = languages.index(row["lang"])
                out.setdefault(row["word"], floor.copy())[at] = math.log(row["n"] / (sums[row["lang"]] + 1))
            return out

        known = model_rows(table, word_share)
        by_length = []
        for n in range(1, LONGEST_GRAM + 1):
            pieces = table.select("lang", F.explode(_grams_column(n)).alias("word"), "n").groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
            by_length.append(model_rows(pieces, gram_share))
            pieces.unpersist()
        prior = np.array([totals[x] for x in languages], float)
        return LanguageModel(languages, np.log(prior / prior.sum()), known, by_length)
    finally:
        table.unpersist()


def judge(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """The likeliest language of each text, and its share of the evidence."""
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__  # numbers every new word
    places = [np.fromiter(map(index.__getitem__, found), np.int64, len(found)) for found in map(words, texts)]
    table = model.score_words(list(index)) if model.languages else None
    names, scores = [], []
    for found in places:
        if not len(found) or table is None:
            names.append(UNDETERMINED)
            scores.append(0.0)
            continue
        total = model.prior + table[found].sum(axis=0)
        best = int(total.argmax())
        names.append(model.languages[best])
        scores.append(float(1 / np.exp(total - total[best]).sum()))
    return names, scores


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", output_col: str = "language") -> DataFrame:
    """All columns, and ``output_col`` as a struct of ``lang_pred`` and ``score``; only the texts leave the JVM.

    Null texts and those without a letter are ``und`` with score 0, and so are all if the model knows no language.
    Ties go to the first language by name. Repeated rows are each judged, and an empty table gives none.
    """
    # Plain fields: executors need not have this library to read them.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    result = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def find(texts: pa.Array) -> pa.Array:
        model, names, scores = LanguageModel(**shared.value), [], []
        for piece in text_pieces(pa.RecordBatch.from_arrays([texts], ["text"]), 0, _MIN_PIECE):
            more = judge(piece.column(0).to_pylist(), model)
            names += more[0]
            scores += more[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Declared as not repeatable, so that a filter on the result does not have the texts judged twice.
    return docs.withColumn(output_col, F.arrow_udf(find, result).asNondeterministic()(F.col(text_col)))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)``: the language of every whole text, as :func:`with_language` finds it."""
    found = with_language(docs.select(F.col(id_col), F.col(text_col).alias("_text")), model, "_text", "_language")
    return found.select(id_col, "_language.lang_pred", "_language.score")
