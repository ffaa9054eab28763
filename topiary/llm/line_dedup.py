"""Removal of lines that repeat, exactly or within a few edits, anywhere in the corpus.

Two lines within k edits share one of k + 1 segments of the shorter one, at almost the same place. So every
line files its own segments under its length, and looks up, for each length up to k bytes shorter, the few
substrings where an untouched segment could lie. Lines that meet this way are then compared by a bit-parallel
automaton that follows only the 2k + 1 diagonals an alignment within k edits can use. Where very many lines meet,
their rarest pieces tell which of them to compare.

A line takes one edit for every ``MIN_BYTES`` bytes, up to the greatest number: in a few letters, one more edit
makes another word. Lines are known by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiary.llm.components import connected_components
from topiary.llm.tokens import text_pieces
from topiary.session import checkpoint_root

MIN_BYTES = 12
TILE_LINES = 5000
PIECE_BYTES = 1 << 20

#: Up to this many lines are compared without an index.
SMALL_GROUP = 16
#: Bytes of the pieces that index a larger group.
PIECE = 4

#: Tables of line keys up to this many rows are sent to all tasks; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Likewise for the marks of repeated lines, in bytes.
BROADCAST_BYTES = 20_000_000


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the ``edits + 1`` nearly equal segments of a line."""
    n = edits + 1
    short, longer = length // n, length % n
    sizes = [short + (i >= n - longer) for i in range(n)]
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def allowance(length: int, edits: int, min_bytes: int) -> int:
    """How many edits a line of this length takes: one for every ``min_bytes`` bytes, ``edits`` at most."""
    return min(edits, length // min_bytes)


_PLACES: dict[tuple[int, int, int], tuple] = {}  # of line lengths met before


def _places(n: int, edits: int, min_bytes: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """:func:`_find_places`, worked out once for each of the shorter lengths."""
    key = n, edits, min_bytes
    if key in _PLACES:
        return _PLACES[key]
    found = _find_places(*key)
    if n < 10_000:
        _PLACES[key] = found
    return found


def _find_places(n: int, edits: int, min_bytes: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Start, end and hash seed of the parts under which a line of n bytes is filed, and of those it looks up."""
    filed = [(a, a + s, n * (edits + 1) + i) for i, (a, s) in enumerate(segments(n, allowance(n, edits, min_bytes)))]
    wanted = []
    for length in range(max(min_bytes, n - edits), n + 1):
        extra, k = n - length, allowance(length, edits, min_bytes)
        if extra > k:
            continue
        for i, (a, s) in enumerate(segments(length, k)):
            # At most i edits lie left of segment i, and k - i right of it.
            low = max(0, a - i, a + extra - (k - i))
            high = min(n - s, a + i, a + extra + (k - i))
            wanted += [(p, p + s, length * (edits + 1) + i) for p in range(low, high + 1)]
    return filed, wanted


def signatures(line: bytes, edits: int, min_bytes: int = 1) -> tuple[list[int], list[int]]:
    """Hashes under which a line is filed, and those it looks up among lines no longer than itself."""
    filed, wanted = ([xxhash.xxh3_64_intdigest(line[a:b], seed) for a, b, seed in places] for places in _places(len(line), edits, min_bytes))
    return filed, wanted


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements of bytes turn ``a`` into ``b``.

    ``reach[e]`` has a bit for every diagonal (place in ``b`` less place in ``a``) that e edits can reach.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = 0
    size = min(len(a), len(b))
    step = 64
    while start + step <= size and a[start : start + step] == b[start : start + step]:
        start += step
    a, b = a[start:], b[start:]
    full = (1 << (2 * edits + 1)) - 1
    reach = [1 << edits]
    for e in range(edits):
        reach.append((reach[e] | reach[e] << 1) & full)
    for i, x in enumerate(a):
        equal = 0
        for d in range(2 * edits + 1):
            j = i + d - edits
            if 0 <= j < len(b) and b[j] == x:
                equal |= 1 << d
        before, reach = reach, [reach[0] & equal]
        for e in range(1, edits + 1):
            # Equal bytes; a replaced byte; a byte only in a; a byte only in b.
            reach.append((before[e] & equal | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & full)
        if not reach[edits]:
            return False
    return bool(reach[edits] >> (len(b) - len(a) + edits) & 1)


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _lines(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split(b"\n") if text else []


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_pieces(batch, 1, PIECE_BYTES):
            ids, places, keys = [], [], []
            for id_, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                for place, line in enumerate(_lines(text)):
                    if line.strip():
                        ids.append(id_)
                        places.append(place)
                        keys.append(xxhash.xxh3_64_intdigest(line))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(_signed(keys))], ["id", "place", "line"])


def _long_lines(piece: pa.RecordBatch, column: int, min_bytes: int) -> list[bytes]:
    return list({line for text in piece.column(column).to_pylist() for line in _lines(text) if len(line) >= min_bytes})


def _signature_rows(edits: int, min_bytes: int, filed: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 0, PIECE_BYTES):
                found, keys, sizes = [], [], []
                for line in _long_lines(piece, 0, min_bytes):
                    places = _places(len(line), edits, min_bytes)[0 if filed else 1]
                    found += [xxhash.xxh3_64_intdigest(line[a:b], seed) for a, b, seed in places]
                    keys.append(xxhash.xxh3_64_intdigest(line))
                    sizes.append(len(places))
                yield pa.RecordBatch.from_arrays([pa.array(_signed(found)), pa.array(np.repeat(_signed(keys), np.array(sizes, np.int64)))], ["found", "line"])

    return run


def meetings(texts: DataFrame, edits: int, min_bytes: int) -> DataFrame:
    """``(key, a, b)``: every line that looks up a signature, with the smallest line filed under it."""
    filed, wanted = (texts.mapInArrow(_signature_rows(edits, min_bytes, x), "found bigint, line bigint") for x in (True, False))
    least = filed.groupBy("found").agg(F.min("line").alias("b"))
    # Hashed anew, so that both sides are dealt out for the join and a signature of very many lines can be split over tasks.
    least = least.select(F.xxhash64("found").alias("key"), "b")
    return wanted.select(F.xxhash64("found").alias("key"), F.col("line").alias("a")).join(least, "key").where("a != b")


def _pieces(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of nearly equal pieces of a line, of about ``PIECE`` bytes, and at least ``edits + 1`` of them."""
    return segments(length, max(edits, min(8 * edits + 7, length // PIECE - 1)))


def link(lines: list[bytes], edits: int, min_bytes: int) -> list[tuple[int, int]]:
    """Links that join all lines connected by few enough edits, one fewer than lines at most.

    An edit spoils one piece of a line, so any ``k + 1`` pieces keep one whole. Every line is indexed under its
    rarest ones, and only lines that hold such a piece at almost the same place are compared, unless others link them.
    """
    label, out = np.arange(len(lines)), []
    bytes_of = np.array([np.bincount(np.frombuffer(x, np.uint8) & 31, minlength=32) for x in lines], np.int32) if len(lines) > SMALL_GROUP else None

    def meet(i: int, others: np.ndarray) -> None:
        others = others[label[others] != label[i]]
        if len(others) > SMALL_GROUP:
            # An edit takes away one byte and adds one, at most.
            others = others[np.abs(bytes_of[others] - bytes_of[i]).sum(axis=1) <= 2 * edits]
        while len(others):
            j = int(others[0])
            if within(lines[j], lines[i], allowance(min(len(lines[i]), len(lines[j])), edits, min_bytes)):
                out.append((i, j))
                label[label == label[j]] = label[i]
                others = others[label[others] != label[i]]
            else:
                others = others[1:]

    if len(lines) <= SMALL_GROUP:
        for i in range(1, len(lines)):
            meet(i, np.arange(i))
        return out

    cuts = {n: _pieces(n, allowance(n, edits, min_bytes)) for n in {len(x) for x in lines}}
    common = Counter((len(x), a, x[a : a + s]) for x in lines for a, s in cuts[len(x)])
    index = defaultdict(list)
    for i, x in enumerate(lines):
        held = sorted(((len(x), a, x[a : a + s]) for a, s in cuts[len(x)]), key=common.__getitem__)
        for piece in held[: allowance(len(x), edits, min_bytes) + 1]:
            index[piece].append(i)
    index = {piece: np.array(found) for piece, found in index.items()}
    for i, x in enumerate(lines):
        for n in range(len(x) - edits, len(x) + 1):
            extra, k = len(x) - n, allowance(n, edits, min_bytes)
            if n not in cuts or extra > k:
                continue
            # A piece moved by d bytes costs d edits before it, and as many after it as bring the lengths in line.
            moves = range(-((k - extra) // 2), (k + extra) // 2 + 1)
            for a, s in cuts[n]:
                for place in {a + d for d in moves if 0 <= a + d <= len(x) - s}:
                    if (found := index.get((n, a, x[place : place + s]))) is not None:
                        meet(i, found)
    return out


def _compare(edits: int, min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, lines = None, [], []

        def links() -> pa.RecordBatch:
            found = np.array(link(lines, edits, min_bytes), np.int64).reshape(-1, 2)
            known = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(known[found[:, 0]]), pa.array(known[found[:, 1]])], ["a", "b"])

        for batch in batches:
            for *at, id_, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != group:
                    if len(ids) > 1:
                        yield links()
                    group, ids, lines = at, [], []
                ids.append(id_)
                lines.append(line)
        if len(ids) > 1:
            yield links()

    return run


def similar_lines(docs: DataFrame, text_col: str = "text", edits: int = 2, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(line, component)``: groups of different lines that are joined by steps of as many edits as the shorter one takes.

    Lines are compared with those that share a signature. Signatures that the same lines share count once, and one of
    more than ``TILE_LINES`` lines is cut into parts, every two of which meet in a task of their own.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(text_col))
    met = meetings(texts, edits, min_bytes).select("key", F.explode(F.array("a", "b")).alias("line")).distinct().checkpoint()
    near = met.select("line").distinct()

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 0, PIECE_BYTES):
                lines = _long_lines(piece, 0, min_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(_signed([xxhash.xxh3_64_intdigest(x) for x in lines])), pa.array(lines, pa.binary())], ["line", "content"])

    wanted = F.broadcast(near) if met.count() <= BROADCAST_ROWS else near
    texts_of = texts.mapInArrow(contents, "line bigint, content binary").join(wanted, "line", "left_semi").groupBy("line").agg(F.min("content").alias("content"))
    members = F.count(F.lit(1)).alias("n"), F.bit_xor("line").alias("x"), F.bit_xor(F.xxhash64("line")).alias("y")
    groups = met.groupBy("key").agg(*members).groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    placed = met.join(groups.select("key", F.ceil(F.col("n") / TILE_LINES).cast("int").alias("parts")), "key")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("line"), F.col("parts")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("one"), F.greatest(p, "part").alias("two")))
    tiles = placed.select("key", "line", F.explode(others).alias("tile")).select("key", "tile.*", "line").join(texts_of, "line")
    tiles = tiles.select("key", "one", "two", "line", "content").repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
    links = tiles.mapInArrow(_compare(edits, min_bytes), "a bigint, b bigint")
    return connected_components(links).select(F.col("node").alias("line"), "component")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with every line kept only at its first place in the corpus, and ``removed_lines`` added.

    First is by document id, then by place in the text. Lines count as repeated if they are equal, or
    joined to an earlier one by steps of few inserted, deleted or replaced bytes: one for every ``min_bytes`` bytes
    of the shorter line, ``edits`` at most. Lines of white space only always stay. All columns are returned; a null text stays null, and a text of
    repeated lines only becomes ''. Rows that repeat an id are treated as one document. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    similar = similar_lines(docs, text_col, edits, min_bytes)
    lines = texts.mapInArrow(_occurrences, "id bigint, place int, line bigint")
    groups = F.broadcast(similar) if similar.count() <= BROADCAST_ROWS else similar
    lines = lines.join(groups, "line", "left").select("id", "place", F.coalesce("component", "line").alias("line"))
    at = F.struct("id", "place")
    firsts = lines.groupBy("line").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    # Hashed anew, so that a line of very many texts can be split over tasks.
    firsts = firsts.select(F.xxhash64("line").alias("key"), "first")
    repeats = lines.select(F.xxhash64("line").alias("key"), "id", "place").join(firsts, "key").where(at != F.col("first"))
    repeats = repeats.groupBy("id").agg(F.sort_array(F.collect_set("place")).alias("places"))

    # One byte for each line of a text up to its last repeat, so that no line has to be searched for.
    def mark(place: Column, i: Column) -> Column:
        return F.concat(F.repeat(F.lit("0"), place - F.coalesce(F.get("places", i - 1), F.lit(-1)) - 1), F.lit("1"))

    marks = F.array_join(F.transform("places", mark), "").cast("binary")
    name = "_repeats"
    while name in docs.columns:
        name += "_"
    repeats = repeats.select(F.col("id").alias(id_col), F.struct(marks.alias("marks"), F.size("places").alias("n")).alias(name)).checkpoint()
    # A short list goes to the texts; a long one has the texts shuffled to it.
    short = repeats.agg(F.coalesce(F.sum(F.length(f"{name}.marks") + 16), F.lit(0))).first()[0] <= BROADCAST_BYTES
    out = docs.join(F.broadcast(repeats) if short else repeats, id_col, "left")
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda x, i: F.substr(F.col(f"{name}.marks"), i + 1, F.lit(1)) != F.lit(b"1"))
    text = F.when(F.col(name).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(f"{name}.n", F.lit(0))
    return out.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed_lines"], removed.alias("removed_lines"))
