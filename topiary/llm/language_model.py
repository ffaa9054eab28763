"""Scoring texts with an n-gram language model held as a weighted backoff automaton.

States are the word sequences met in training: single words, and longer sequences met at least twice; the empty
one is the root. From a state, an arc leads along every word that followed it; for any other word the failure arc
leads, at a price, to the state of the shorter sequence, in the end to the root, from where every word has an arc
and unknown ones share the mass that discounting took from the known. A text is read once from left to right:
every arc taken adds its logarithm and leads to the next state. With ``c`` for counts, ``h`` for a state and
``h'`` for its shorter one, the weights are

    arc: p(w | h) = (c(h w) + m * p(w | h')) / (c(h) + m)        failure arc: m / (c(h) + m)

The automaton grows with the corpus, so no task holds it whole. Documents are dealt into blocks; each block
asks for the counts of its own distinct sequences, and every range of sequence keys adds up what all blocks
counted and answers each of them. Sequences of three words or more are only asked for once the shorter ones are
answered, and only where they follow a state. A block then builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiary.llm.tokens import mix, text_pieces, tokenize

START, END = np.uint64(0x535441525400), np.uint64(0x454E4400)  # stand before and after every text
BLOCK_BYTES = 6 << 20
CENSUS_KEYS = 1 << 20  # a task sends on its word counts when its pieces of text have more distinct words than this
RUN = 64  # long texts are read in runs of so many tokens, side by side

_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEY = np.uint64(2**64 - 256)  # sequences are known by 56 bits


@dataclass(frozen=True)
class CorpusCounts:
    """Totals over the training texts: tokens, distinct tokens, and those seen once and twice."""

    tokens: int
    types: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        """The absolute discount that the numbers of rare tokens suggest."""
        return min(0.95, max(0.05, self.once / max(1, self.once + 2 * self.twice)))

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities at the root for tokens with these counts; all unknown ones are one event."""
        if not self.tokens:
            return np.ones(len(counts))
        known = (counts - self.discount) / self.tokens
        return np.where(counts > 0, known, self.discount * self.types / self.tokens)


def _ranges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys; buckets are equal ranges of the key space."""
    edges = [(2**64 * i + buckets - 1) // buckets for i in range(1, buckets)]
    return np.concatenate(([0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]))


def _texts_with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """START, the tokens and END of every text in a row, and how many that makes for each."""
    tokens = tokenize(texts)
    sizes = tokens.counts + 2
    ends = np.cumsum(sizes)
    flat = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    inner = np.ones(len(flat), bool)
    inner[ends - 1] = inner[ends - sizes] = False
    flat[inner] = tokens.hashes & _KEY
    flat[ends - 1], flat[ends - sizes] = END, START
    return flat, sizes


def _grams(flat: np.ndarray, sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the 1- to ``order``-token sequences that end at each token; 0 where the text is too short."""
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = [flat]
    for k in range(1, order):
        longer = np.zeros(len(flat), np.uint64)
        longer[1:] = mix(out[-1][:-1] * _STEP + flat[1:])
        out.append(np.where(place >= k, longer & _KEY, np.uint64(0)))
    return out


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for numbers that hardly repeat, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _census(buckets: int):
    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)
        at = _ranges(keys, buckets)
        full = [b for b in range(buckets) if at[b + 1] > at[b]]
        cut = lambda x: pa.array([_planes(x[at[b] : at[b + 1]]) for b in full], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), cut(keys), cut(counts)], ["bucket", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for piece in text_pieces(batch, 0):
                flat, _ = _texts_with_ends(piece.column(0))
                found.append(np.unique(flat[flat != START], return_counts=True))
                held += len(found[-1][0])
                if held > CENSUS_KEYS:
                    yield rows(found)
                    found, held = [], 0
        if found:
            yield rows(found)

    return run


def _planes(values: np.ndarray) -> bytes:
    """Numbers with all first bytes together, then all second ones: sorted or small ones compress well so."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _column(table: pa.Table, name: str, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(b, np.uint8).reshape(width, -1).T.reshape(-1).view(kind) for b in table[name].to_pylist()]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For every key in the table's rows its place among the distinct keys, and their summed counts."""
    keys, counts = _column(table, "keys", "<u8"), _column(table, "counts", "<i8")
    distinct, at = np.unique(keys, return_inverse=True)
    return at, np.bincount(at, counts, len(distinct)).astype(np.int64)


def count_corpus(texts: DataFrame, buckets: int) -> CorpusCounts:
    """Totals over all texts of a one-column table."""

    def add(table: pa.Table) -> pa.Table:
        _, c = _totals(table)
        return pa.table({k: pa.array([int(v)], pa.int64()) for k, v in {"tokens": c.sum(), "types": len(c), "once": (c == 1).sum(), "twice": (c == 2).sum()}.items()})

    rows = texts.mapInArrow(_census(buckets), "bucket int, keys binary, counts binary")
    parts = rows.groupBy("bucket").applyInArrow(add, "tokens bigint, types bigint, once bigint, twice bigint")
    return CorpusCounts(*[x or 0 for x in parts.agg(*[F.sum(c) for c in ("tokens", "types", "once", "twice")]).first()])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block in a batch as one compressed value, which makes them small to send."""
    for batch in batches:
        for piece in text_pieces(batch, 2, 8 * BLOCK_BYTES):
            blocks, at = np.unique(piece.column(0).to_numpy(), return_inverse=True)
            order, ends = np.argsort(at, kind="stable"), np.cumsum(np.bincount(at, minlength=len(blocks)))
            packed = []
            for rows in np.split(order, ends[:-1]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(piece.take(pa.array(rows)))
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary())], ["block", "packed"])


class _Block:
    """The texts of one block, and the corpus counts of their sequences as far as replies have come.

    Step 0 asks for words and pairs, every later step for sequences one word longer than the step before.
    """

    def __init__(self, table: pa.Table, order: int):
        self.rows = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["packed"]])
        self.flat, self.sizes = _texts_with_ends(self.rows["text"])
        self.grams = _grams(self.flat, self.sizes, order)
        self.counts: list[np.ndarray] = []
        self.places: list[np.ndarray] = []

    def before(self, k: int) -> np.ndarray:
        """For every token, how often the k tokens before it were met."""
        return np.append(0, self.counts[k - 1][:-1])

    def wanted(self, step: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The keys to ask for, in order, and for each length of sequence the key's place at every token."""
        if step == 0:
            asked = self.grams[:2]
        else:
            asked = self.grams[step + 1 : step + 2] = [np.where(self.before(step + 1) >= 2, self.grams[step + 1], np.uint64(0))]
        found = [np.unique(g, return_inverse=True) for g in asked]
        keys = _distinct(np.concatenate([distinct for distinct, _ in found]))
        return keys, [np.searchsorted(keys, distinct)[at] for distinct, at in found]

    def take_replies(self, replies: pa.Table, steps: int) -> None:
        for step in range(steps):
            keys, places = self.wanted(step)
            own = replies.filter(pc.equal(replies["step"], step)).sort_by("bucket")
            sums = _column(own, "counts", "<i8")
            sums[keys == 0] = 0  # stands for all sequences that are too short or not asked for
            self.counts += [sums[at] for at in places]
            self.places += places


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of numbers from 0 on in rising order.

    Sorting the numbers with their places as last bits is several times faster than ``np.argsort``, where both fit.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _one_of_each(names: np.ndarray, where: np.ndarray) -> np.ndarray:
    """A place of every different name among those that ``where`` marks."""
    place = np.full(names.max(initial=0) + 1, -1)
    marked = np.flatnonzero(where)
    place[names[marked]] = marked
    return place[place >= 0]


class Automaton:
    """States with failure arcs, and arcs sorted by state and word.

    ``names[k]`` and ``counts[k]`` give a number and the count of the sequence of k + 1 words that ends at each
    token of some texts.
    """

    def __init__(self, names: list[np.ndarray], counts: list[np.ndarray], corpus: CorpusCounts, mass: float):
        self.words = names[0]
        self.width = int(self.words.max(initial=0)) + 1  # an arc's key is its state times this, plus its word
        states = [np.zeros(len(self.words), np.int64)]  # for each length, the state that the last words are in
        failure, price, size = [np.zeros(1, np.int64)], [np.zeros(1)], 1
        for name, count in zip(names[:-1], counts, strict=False):
            one = _one_of_each(name, count >= (2 if len(states) > 1 else 1))
            number = np.zeros(name.max(initial=0) + 1, np.int64)
            number[name[one]] = size + np.arange(len(one))
            failure.append(states[-1][one])
            price.append(np.log10(mass / (count[one] + mass)))
            own = number[name]
            states.append(np.where(own > 0, own, states[-1]))
            size += len(one)
        self.failure, self.price = np.concatenate(failure), np.concatenate(price)

        p = corpus.root(counts[0])
        one = _one_of_each(names[0], np.ones(len(self.words), bool))
        arcs = [(self.words[one], p[one], states[1][one])]
        for k in range(1, len(names)):
            p = (counts[k] + mass * p) / (np.append(0, counts[k - 1][:-1]) + mass)
            one = _one_of_each(names[k], counts[k] > 0)
            arcs.append((states[k][one - 1] * self.width + self.words[one], p[one], states[min(k + 1, len(states) - 1)][one]))
        keys, weights, targets = (np.concatenate(x) for x in zip(*arcs, strict=True))
        order = _order(keys)
        self.arcs, self.weights, self.targets = keys[order], np.log10(weights[order]), targets[order]

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: the states reached, and the logarithms gathered on the way."""
        states, gained, still = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(still):
            keys = states[still] * self.width + words[still]
            order = _order(keys)  # searching in order stays within the processor's cache
            keys, still = keys[order], still[order]
            at = np.minimum(np.searchsorted(self.arcs, keys), len(self.arcs) - 1)
            found = self.arcs[at] == keys
            there, at, still = still[found], at[found], still[~found]
            gained[there] += self.weights[at]
            states[there] = self.targets[at]
            gained[still] += self.price[states[still]]
            states[still] = self.failure[states[still]]
        return states, gained

    def read(self, sizes: np.ndarray, order: int) -> np.ndarray:
        """The logarithm of each text's probability; ``sizes`` are the texts' tokens with START and END.

        All texts are read side by side. A state depends on the last ``order - 1`` words alone, so long texts are
        read in several runs, each of which first reads those words without counting them.
        """
        begins = np.cumsum(sizes) - sizes
        runs = -(-(sizes - 1) // RUN)
        text = np.repeat(np.arange(len(sizes)), runs)
        first = begins[text] + 1 + RUN * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
        last = np.minimum(first + RUN, (begins + sizes)[text])
        at = np.maximum(first - (order - 1), begins[text])
        longest = np.argsort(at - last, kind="stable")
        text, first, last, at = text[longest], first[longest], last[longest], at[longest]
        lengths = last - at
        states, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for n in range(lengths.max(initial=0)):
            live = np.searchsorted(-lengths, -n)  # runs longer than n come first
            now = at[:live] + n
            states[:live], gained = self.step(states[:live], self.words[now])
            total[:live] += np.where(now >= first[:live], gained, 0)
        return np.bincount(text, total, len(sizes))


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 3, mass: float = 10.0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every document with a model of those for which ``learn`` is true.

    Returns ``(id, learned, n_tokens, n_known, train_tokens, base_score, score)``: tokens are the words and one
    end; ``n_known`` were seen in training; ``base_score`` is the log10 probability by add-one unigrams and
    ``score`` the automaton's. ``order``, two at least, is the length of the longest sequences; ``mass`` is ``m``
    above. Null texts count as empty ones, which consist of an end.
    Repeated rows are each counted and scored, an empty table gives none, and other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // block_bytes
    buckets = 1 + blocks // 3
    known = F.coalesce(learn, F.lit(False))
    totals = count_corpus(docs.where(known).select(text_col), buckets)
    id_type = docs.schema[id_col].dataType.simpleString()
    block = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")
    dealt = docs.select(block.alias("block"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), known.alias("learned"))
    dealt = dealt.mapInArrow(_pack, "block int, packed binary").repartition(buckets, "block")

    def ask(step: int):
        def run(table: pa.Table, replies: pa.Table | None = None) -> pa.Table:
            own = _Block(table, order)
            if step:
                own.take_replies(replies, step)
            learned = np.repeat(own.rows["learned"].to_numpy(), own.sizes)
            keys, places = own.wanted(step)
            counts = sum(np.bincount(at, learned, len(keys)) for at in places).astype(np.int64)
            edges = _ranges(keys, buckets)
            full = [b for b in range(buckets) if edges[b + 1] > edges[b]]
            cut = lambda x: pa.array([_planes(x[edges[b] : edges[b + 1]]) for b in full], pa.binary())
            return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(full), pa.int32()), "keys": cut(keys), "counts": cut(counts)})

        # Spark tells the two kinds of grouped function apart by their number of arguments.
        return run if step else lambda table: run(table)

    def answer(step: int):
        def run(table: pa.Table) -> pa.Table:
            at, sums = _totals(table)
            ends = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])
            replies = pa.array([_planes(x) for x in np.split(sums[at], ends[:-1])], pa.binary())
            return pa.table({"block": table["block"], "step": pa.array([step] * len(table), pa.int32()), "bucket": table["bucket"], "counts": replies})

        return run

    def read(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Block(table, order)
        own.take_replies(replies, order - 1)
        sizes, seen = own.sizes, own.counts[0]
        scores = Automaton(own.places, own.counts, totals, mass).read(sizes, order)
        starts = np.cumsum(sizes) - sizes
        base, hits = np.log10(seen + 1) - np.log10(totals.tokens + totals.types + 1), (seen > 0).astype(np.int64)
        base[starts] = hits[starts] = 0  # nothing is read at START
        columns = {"id": own.rows["id"], "learned": own.rows["learned"], "n_tokens": sizes - 1, "n_known": np.add.reduceat(hits, starts)}
        return pa.table(columns | {"train_tokens": np.full(len(sizes), totals.tokens), "base_score": np.add.reduceat(base, starts), "score": scores})

    asked, answers = "bucket int, block int, keys binary, counts binary", None
    for step in range(order - 1):
        groups = dealt.groupBy("block")
        questions = groups.cogroup(answers.groupBy("block")).applyInArrow(ask(step), asked) if step else groups.applyInArrow(ask(step), asked)
        replies = questions.groupBy("bucket").applyInArrow(answer(step), "block int, step int, bucket int, counts binary").repartition(buckets, "block")
        answers = answers.unionByName(replies) if step else replies
    result = f"id {id_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(read, result).withColumnRenamed("id", id_col)
