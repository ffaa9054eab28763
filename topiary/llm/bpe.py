"""Byte-pair encoding and decoding of whole documents with a published vocabulary file.

What stands between white space is encoded when it is first met, and looked up from then on. New words of a piece
of text are encoded together: the distinct words' symbols lie in one flat numpy array, and every round merges, in
each word, its adjacent pair of lowest rank. Ranks are found by binary search over the sorted keys of all mergeable pairs. A word leaves the array when none of its pairs can merge.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiary.llm.tokens import text_pieces

_WHITE_SPACE = r"\t\n\x0b\f\r \x85\xa0  -     　"
_SHIFT = 32
_NONE = np.iinfo(np.int64).max

# Chunks with this many characters in all are remembered, then forgotten together; that takes some 100 MB.
_KNOWN_CHARACTERS = 4 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    shown = set(printable)
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Symbol ids of bytes inside and at the end of a word, the merges, and every token's text."""

    inner: np.ndarray
    final: np.ndarray
    keys: np.ndarray  # left id << 32 | right id of every mergeable pair, sorted
    ranks: np.ndarray
    merged: np.ndarray
    tokens: list[str]
    special: dict[str, int]
    split: str


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` of the word-end byte-level BPE kind; other kinds raise ValueError."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, steps = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
    end, ids = model.get("end_of_word_suffix"), model["vocab"]
    kinds = [s["type"] for s in steps]
    normal = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    if model["type"] != "BPE" or not end or kinds != ["Split", "ByteLevel"] or normal != ["NFC", "Replace", "Lowercase"]:
        raise ValueError("not a lower-casing byte-level BPE vocabulary with word ends")
    if spec["decoder"] is not None:
        raise ValueError("only vocabularies that decode to space-joined tokens are supported")
    pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    keys = np.array([ids[a] << _SHIFT | ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
    for text, i in [*ids.items(), *special.items()]:
        tokens[i] = text
    chars = byte_characters()
    return Vocabulary(
        inner=np.array([ids[c] for c in chars], np.int64),
        final=np.array([ids[c + end] for c in chars], np.int64),
        keys=keys[order],
        ranks=order.astype(np.int64),
        merged=np.array([ids[a + b] for a, b in pairs], np.int64)[order],
        tokens=tokens,
        special=special,
        split=steps[0]["pattern"]["Regex"],
    )


def encode_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty words laid end to end, and the number of tokens of each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols, word = v.inner[data], np.repeat(np.arange(len(words)), sizes)
    last = np.cumsum(sizes) - 1
    symbols[last] = v.final[data[last]]
    done_symbols, done_words = [], []
    while len(symbols):
        # The rank of the pair that starts at each symbol; none at the last symbol of a word.
        keys = symbols[:-1] << _SHIFT | symbols[1:]
        at = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
        found = (v.keys[at] == keys) & (word[:-1] == word[1:])
        ranks = np.append(np.where(found, v.ranks[at], _NONE), _NONE)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        counts = np.diff(np.append(starts, len(word)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), counts)
        open_ = lowest != _NONE
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
        hits = np.flatnonzero(open_ & (ranks == lowest))
        if len(hits) > 1:
            # "aaa" holds the pair "aa" twice, overlapping: of each run of hits take every other one.
            run_start = np.append(True, np.diff(hits) != 1)
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
        if len(hits):
            symbols[hits] = v.merged[at[hits]]
            open_[hits + 1] = False
        symbols, word = symbols[open_], word[open_]
    if not done_words:
        return np.empty(0, np.int64), np.zeros(len(words), np.int64)
    word = np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes lists of texts with one vocabulary, and remembers the chunks between white space that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.known_characters = 0
        self.words = regex.compile(vocabulary.split.replace(r"\s", _WHITE_SPACE))
        self.spaces = regex.compile(f"[{_WHITE_SPACE}]+")
        self.controls = regex.compile("[\x1c-\x1f]")  # white space to str.split, not to the vocabulary
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def chunks(self, text: str) -> list[str]:
        """The text between white space, normalised; special tokens stand alone, after a space."""
        if self.special and (parts := self.special.split(text))[1:]:
            return [c for i, p in enumerate(parts) for c in ([f" {p}"] if i % 2 else self._chunks(p))]
        return self._chunks(text)

    def _chunks(self, text: str) -> list[str]:
        # Lower-casing is by character: a capital sigma always becomes a medial one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.spaces.split(text) if self.controls.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        return [np.frombuffer(packed, "<u4") for packed in self.encode_packed(texts)]

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """The token ids of every text, packed as little-endian 32-bit integers."""
        chunks = [self.chunks(t) for t in texts]
        if self.known_characters > _KNOWN_CHARACTERS:
            self.known, self.known_characters = {}, 0
        new = list(set(chain.from_iterable(chunks)).difference(self.known))
        self.known.update(zip(new, self._encode_chunks(new), strict=True))
        self.known_characters += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The packed token ids of every chunk. Words are merged once, however many chunks have them."""
        words = [[c] if c[:1] == " " else self.words.findall(c) for c in chunks]
        distinct = list(dict.fromkeys(chain.from_iterable(words)))
        if not distinct:
            return [b""] * len(chunks)
        ids, sizes = encode_words([w.encode("utf-8", "replace") for w in distinct], self.vocabulary)
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        packed = {w: data[start:end] for w, start, end in zip(distinct, [0, *ends], ends)}
        for text, i in self.vocabulary.special.items():
            if f" {text}" in packed:  # one id instead of the pieces of its spelling
                packed[f" {text}"] = i.to_bytes(4, "little")
        return [b"".join(map(packed.__getitem__, w)) for w in words]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, tokens)``: every whole text as token ids, packed as little-endian 32-bit integers.

    Null and empty texts, and texts of white space only, have no tokens. Repeated rows are each encoded,
    an empty table gives an empty result, and other columns are ignored.
    """
    # Plain fields: executors need not have this library to read them.
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(**shared.value))
        for batch in batches:
            for piece in text_pieces(batch, 1, 1 << 20):
                ids = encoder.encode_packed([t or "" for t in piece.column(1).to_pylist()])
                columns = [piece.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "tokens"])

    out = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"id {id_type}, n_tokens bigint, tokens binary")
    return out.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens", output_col: str = "decoded") -> DataFrame:
    """Add the text of packed token ids: the tokens' own spellings, special ones too, joined by spaces.

    Null stays null, and no tokens give ''. An id outside the vocabulary raises an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tokens, texts = pa.array(shared.value, pa.string()), []
        for piece in text_pieces(pa.RecordBatch.from_arrays([packed], ["ids"]), 0):
            ids = piece.column(0)
            ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False) // 4))
            spelled = tokens.take(pa.array(np.frombuffer(b"".join(x or b"" for x in ids.to_pylist()), "<u4")))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelled)
            joined = pc.binary_join(lists, " ")
            texts.append(pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.string())))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return encoded.withColumn(output_col, decode(F.col(tokens_col)))
