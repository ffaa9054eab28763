"""Exact token counts of every prefix of a text, under a published piece vocabulary.

The encoding of a text is not the start of the encoding of a longer one, but its last token is all that a longer
one needs: two tokens stand side by side in some encoding only if they are also the encoding of their own joint
text. So one pass from left to right finds, for every prefix, the one token that can end it after the tokens of a
shorter prefix, and its count is that prefix's count plus one. No prefix is ever encoded again: the stored counts
answer how many tokens any cut leaves, and where to cut for a budget.

No piece reaches from a letter into the next word, nor over a character that no piece holds. Words are therefore
counted once each, and their counts added up along the text.
"""

from __future__ import annotations

import math
import re
import sys
import types
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiary.llm.tokens import text_pieces

SPACE = "▁"  # stands for a space in pieces

#: Counted words that a Python process remembers; beyond that it starts afresh, which changes no result.
_MEMO_WORDS = 1_000_000


def load_pieces(path: str) -> dict[str, float]:
    """Rank of every piece of a byte-pair ``.model`` file, the first to merge having the lowest.

    Only vocabularies that keep texts as they are, put a space before them and spell unknown characters as bytes
    are supported; others raise ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    normal, kinds = model.normalizer_spec, model.SentencePiece
    changed = normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or changed or not normal.add_dummy_prefix:
        raise ValueError("not a byte-pair vocabulary with byte fallback and unchanged texts")
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
        raise ValueError("vocabularies with user-defined or unused pieces are not supported")
    ranks = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        raise ValueError("vocabularies with pieces of several words are not supported")
    return ranks


class PrefixCounter:
    """Counts the tokens of every prefix of a word, for one vocabulary."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        known = "".join(re.escape(p) for p in ranks if len(p) == 1 and p != SPACE)
        inner = f"[{known}]" if known else "(?!)"
        self.words = re.compile(f"{SPACE}+{inner}*|{inner}+|[^{SPACE}]")
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.side_by_side: dict[tuple[str, str], bool] = {}

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and at the right edge of a piece while it is merged, each with the rank that ends it.

        None if the piece's own text is not encoded as the piece.
        """
        if piece not in self.edges:
            symbols, left, right = list(piece), [], []
            while len(symbols) > 1:
                pairs = [self.ranks.get(a + b, math.inf) for a, b in zip(symbols, symbols[1:], strict=False)]
                rank = min(pairs)
                if rank == math.inf:
                    break
                at = pairs.index(rank)
                if at == 0:
                    left.append((symbols[0], rank))
                if at == len(pairs) - 1:
                    right.append((symbols[-1], rank))
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            whole = symbols == [piece]
            self.edges[piece] = ([*left, (piece, math.inf)], [*right, (piece, math.inf)]) if whole else None
        return self.edges[piece]

    def _fit(self, a: str, b: str) -> bool:
        """Whether the joint text of two tokens is encoded as these two: no merge across the border comes first.

        Without a token before it, a piece fits if it is the encoding of its own text.
        """
        if self._edges(b) is None:
            return False
        if not a:
            return True
        before, after = self._edges(a)[1], self._edges(b)[0]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = before[i], after[j]
            rank = self.ranks.get(x + y, math.inf)
            # Of equal merges the leftmost comes first.
            if rank < x_ends and rank <= y_ends and rank < math.inf:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def counts(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Every word with the tokens of its prefixes, from the empty one to the whole word.

        Words come in sorted order: each goes on from the prefix that it shares with the one before it. The lists
        are used again, so copy what is to be kept.
        """
        ranks, fits, longest = self.ranks, self.side_by_side, self.longest
        before, last, counts = "", [""], [0]
        for word in sorted(words):
            if len(word) == 1 and word not in ranks:
                yield word, [0, len(word.encode("utf-8", "replace"))]
                continue
            shared = 0
            for x, y in zip(word, before, strict=False):
                if x != y:
                    break
                shared += 1
            before = word
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    piece = word[start:end]
                    if piece in ranks:
                        pair = last[start], piece
                        fit = fits.get(pair)
                        if fit is None:
                            fit = fits[pair] = self._fit(*pair)
                        if fit:
                            last.append(piece)
                            counts.append(counts[start] + 1)
                            break
            yield word, counts


def _worker_state(ranks: dict[str, float]) -> types.ModuleType:
    """The counter and its counted words, shared by all tasks that a Python process runs with one vocabulary."""
    name = f"_prefix_counts_{len(ranks)}_{hash(frozenset(ranks.items()))}"
    if name not in sys.modules:
        state = types.ModuleType(name)
        state.counter, state.totals, state.prefixes = PrefixCounter(ranks), {}, {}
        sys.modules[name] = state
    return sys.modules[name]


def _text_words(counter: PrefixCounter, text: str) -> list[str]:
    return counter.words.findall(SPACE + text.replace(" ", SPACE)) if text else []


def _totals(state: types.ModuleType, texts: list[str]) -> list[int]:
    """Tokens of every text."""
    known = _with_room(state, state.totals, _MEMO_WORDS)
    words = [_text_words(state.counter, t) for t in texts]
    known.update((w, counts[-1]) for w, counts in state.counter.counts(set(chain.from_iterable(words)).difference(known)))
    return [sum(map(known.__getitem__, w)) for w in words]


def _with_room(state: types.ModuleType, known: dict, most: int) -> dict:
    if len(known) > most:
        known.clear()
        state.counter.side_by_side.clear()
    return known


def _prefixes(state: types.ModuleType, text: str) -> np.ndarray:
    """Tokens of every prefix of a text, from the empty one to the whole."""
    known = _with_room(state, state.prefixes, _MEMO_WORDS // 4)
    words = _text_words(state.counter, text)
    known.update((w, np.array(counts[1:], np.uint32)) for w, counts in state.counter.counts(set(words).difference(known)))
    if not words:
        return np.zeros(1, np.uint32)
    parts = [known[w] for w in words]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    totals = np.fromiter((p[-1] for p in parts), np.int64, len(parts))
    counts = np.concatenate(parts) + np.repeat(np.cumsum(totals) - totals, sizes)
    counts[0] = 0  # the space before the text is no part of it
    return counts.astype(np.uint32)


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text", prefixes: bool = False) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every whole text; with ``prefixes`` also ``prefix_tokens``.

    ``n_bytes`` is the size in UTF-8. ``prefix_tokens`` packs one little-endian 32-bit count for every prefix, from
    the empty one to the whole text, so it takes four bytes a character. Null and empty texts have no tokens.
    Repeated rows are each counted, an empty table gives an empty result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _worker_state(shared.value)
        for batch in batches:
            for piece in text_pieces(batch, 1, 1 << 20):
                texts = [t or "" for t in piece.column(1).to_pylist()]
                n_bytes = pc.fill_null(pc.binary_length(piece.column(1)), 0).cast(pa.int64())
                if prefixes:
                    counts = [_prefixes(state, t) for t in texts]
                    columns = [pa.array([int(c[-1]) for c in counts], pa.int64()), pa.array([c.astype("<u4").tobytes() for c in counts], pa.binary())]
                else:
                    columns = [pa.array(_totals(state, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays([piece.column(0), n_bytes, *columns], ["id", "n_bytes", "n_tokens", "prefix_tokens"][: 2 + len(columns)])

    schema = f"id {id_type}, n_bytes bigint, n_tokens bigint" + ", prefix_tokens binary" * prefixes
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema).withColumnRenamed("id", id_col)


@F.arrow_udf(T.LongType())
def _longest_within(prefix_tokens: pa.Array, budget: pa.Array) -> pa.Array:
    cuts = []
    for counts, most in zip(prefix_tokens, budget.to_pylist(), strict=True):
        fitting = np.flatnonzero(np.frombuffer(counts.as_buffer(), "<u4") <= most) if counts.is_valid and most is not None else None
        cuts.append(None if fitting is None else int(fitting[-1]) if len(fitting) else 0)
    return pa.array(cuts, pa.int64())


def characters_within(budget: Column | int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """How many characters the longest start of a text with at most ``budget`` tokens has; null without counts or budget."""
    stored = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return _longest_within(stored, (budget if isinstance(budget, Column) else F.lit(budget)).cast("bigint"))


def tokens_of_start(characters: Column | int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Tokens of a text's first ``characters`` characters (of the whole text if it is shorter), read from the stored counts."""
    stored = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    n = characters if isinstance(characters, Column) else F.lit(characters)
    at = F.greatest(F.lit(0), F.least(n, (F.octet_length(stored) / 4).cast("int") - 1))
    # Stored with the lowest byte first; ``conv`` reads the highest first.
    byte = [F.conv(F.hex(F.substring(stored, at * 4 + i + 1, F.lit(1))), 16, 10).cast("bigint") for i in range(4)]
    return sum((b * 256**i for i, b in enumerate(byte)), F.lit(0).cast("bigint"))
