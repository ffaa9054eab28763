"""Porter stemming of token arrays as an Arrow-batched UDF.

Spark has no built-in stemmer, so this is the one piece of per-word Python in the text pipeline. It
is written to keep Python work proportional to the number of *distinct* words, not tokens:

* the UDF receives whole Arrow batches of ``array<string>``;
* it flattens a batch, dictionary-encodes the words (Arrow C++), stems each distinct word once
  (through a memo shared by all tasks of the worker process), and rebuilds the arrays with Arrow
  ``take`` - there is no per-token Python loop;
* it returns the arrays of some documents at a time, so a worker holds one batch and little else.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiary.functions.porter import porter_stem

# Memo of word -> stem shared by every task a Python worker process runs. It lives in a module
# object registered in sys.modules, so that it survives between tasks even though this package's
# code is shipped to workers by value (which gives each task fresh module globals). It is cleared
# between words when it has reached _MEMO_LIMIT entries. A corpus always has more rare words, which are hardly met
# again; the frequent ones are soon back. This only bounds memory: every word is still stemmed.
_MEMO_LIMIT = 100_000
_MEMO_MODULE = "_topiary_stem_memo"

_WORDS_AT_A_TIME = 20_000  # distinct words stemmed between two looks at the memo's size
_DOCUMENTS_AT_A_TIME = 500  # documents in a piece of the result


def _process_memo() -> dict[str, str]:
    holder = sys.modules.get(_MEMO_MODULE)
    if holder is None:
        holder = types.ModuleType(_MEMO_MODULE)
        holder.memo = {}
        sys.modules[_MEMO_MODULE] = holder
    if len(holder.memo) >= _MEMO_LIMIT:
        holder.memo = {}
    return holder.memo


def stem_words(words: list[str]) -> list[str]:
    """Stems of distinct words, through the process-wide memo."""
    memo = _process_memo()
    out = []
    for w in words:
        stem = memo.get(w)
        if stem is None:
            stem = porter_stem(w)
            stem = memo[w] = w if stem == w else stem  # one string for both
        out.append(stem)
    return out


def stem_word(word: str) -> str:
    return stem_words([word])[0]


def _stem_distinct(words: pa.Array) -> pa.Array:
    """Stems of distinct words; only ``_WORDS_AT_A_TIME`` of them are Python strings at once, besides the memo."""
    starts = range(0, len(words), _WORDS_AT_A_TIME)
    stems = [pa.array(stem_words(words.slice(i, _WORDS_AT_A_TIME).to_pylist()), pa.string()) for i in starts]
    return pa.chunked_array(stems, pa.string()).combine_chunks()


def stem_arrow_pieces(words: pa.Array) -> Iterator[pa.Array]:
    """Stem every element of a ``list<string>`` Arrow array, keeping order, repeats and nulls, some documents at a time."""
    if isinstance(words, pa.ChunkedArray):
        words = words.combine_chunks()
    encoded = pc.dictionary_encode(pc.list_flatten(words))
    stems = _stem_distinct(encoded.dictionary)
    offsets = pc.subtract(words.offsets, words.offsets[0])
    for first in range(0, len(words), _DOCUMENTS_AT_A_TIME):
        missing = words.slice(first, _DOCUMENTS_AT_A_TIME).is_null()
        ends = offsets.slice(first, len(missing) + 1)
        values = stems.take(encoded.indices.slice(ends[0].as_py(), ends[-1].as_py() - ends[0].as_py()))
        yield pa.ListArray.from_arrays(pc.subtract(ends, ends[0]), values, mask=missing)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _stem_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in batches:
        yield from stem_arrow_pieces(words)
        del words
        pa.default_memory_pool().release_unused()


@F.arrow_udf(T.StringType())
def _stem_strings_udf(words: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(words)
    return _stem_distinct(encoded.dictionary).take(encoded.indices)


def stem_tokens(tokens: Column | str) -> Column:
    """Porter stem of every token of an ``array<string>`` column."""
    return _stem_tokens_udf(F.col(tokens) if isinstance(tokens, str) else tokens)


def stem_strings(words: Column | str) -> Column:
    """Porter stem of a ``string`` column (for word dictionaries)."""
    return _stem_strings_udf(F.col(words) if isinstance(words, str) else words)
