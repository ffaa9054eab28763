"""URL filters by Bloom filter cascades: exact membership in key lists, without a join per page.

A Bloom filter of the listed keys wrongly accepts some other keys. Since every key that the corpus can ask
for is known beforehand (its *universe*), those false positives can be listed in a second, smaller filter,
the listed keys that this one wrongly accepts in a third, and so on until a level makes no mistake. A key's
membership is decided by the first level that rejects it. The filters' size depends on the list, hardly on
the corpus, and each page is judged by built-in expressions alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiary.llm.expressions import bind, fold_ascii

#: Words in host names that betray gambling, pharmacy, adult and spam sites.
BLOCKED_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "payday", "pharma", "pills", "poker",
    "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
)

#: The levels' filters are kept in the query plan, so a list may hold this many keys.
MAX_LISTED = 2_000_000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words, and how many hashes a key sets."""

    words: np.ndarray
    hashes: int
    salt: int

    def accepts(self, key: Column) -> Column:
        words, out = F.lit(self.words), F.lit(True)
        for position in _positions(key, len(self.words) * 64, self.hashes, self.salt):
            out = out & (F.getbit(F.get(words, F.shiftright(position, 6).cast("int")), position.bitwiseAND(63).cast("int")) == 1)
        return out


def _positions(key: Column, bits: int, hashes: int, salt: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(salt), F.lit(i)), F.lit(bits).cast("bigint")) for i in range(hashes)]


def _build_level(keys: DataFrame, n: int, false_rate: float, salt: int) -> Level:
    hashes = max(1, round(-math.log2(false_rate)))
    words = max(1, math.ceil(n * hashes / math.log(2) / 64))
    positions = keys.select(F.explode(F.array(*_positions(F.col("key"), words * 64, hashes, salt))).alias("p"))
    mask = F.expr("shiftleft(1L, cast(p & 63 as int))")
    rows = positions.groupBy(F.shiftright("p", 6).alias("at")).agg(F.bit_or(mask).alias("bits")).collect()
    out = np.zeros(words, np.int64)
    for row in rows:
        out[row["at"]] = row["bits"]
    return Level(out, hashes, salt)


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Levels that tell, for every ``key`` of ``universe``, whether ``listed`` holds it.

    Both tables have a string column ``key``; nulls and repeats are ignored. The first level's error rate
    follows from both sizes, so that it leaves about as many false positives as there are listed keys; later
    levels err half the time. Listed keys outside the universe need no place. More than MAX_LISTED raise.
    """
    keys = universe.select("key").where("key is not null").distinct()
    marked = listed.select("key").distinct().withColumn("listed", F.lit(True))
    keys = keys.join(marked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("inside")).persist()
    try:
        counts = {row["inside"]: row["count"] for row in keys.groupBy("inside").count().collect()}
        accepted, rejected = counts.get(True, 0), counts.get(False, 0)
        if accepted > MAX_LISTED:
            raise ValueError(f"{accepted} listed keys; the filter holds {MAX_LISTED}")
        levels: list[Level] = []
        mine, others = keys.where("inside"), keys.where("not inside")
        while accepted:
            rate = min(0.5, accepted / (math.sqrt(2) * max(rejected, 1))) if not levels else 0.5
            level = _build_level(mine, accepted, rate, len(levels))
            levels.append(level)
            mine, others = others.where(level.accepts(F.col("key"))), mine
            accepted, rejected = mine.count(), accepted
        return levels
    finally:
        keys.unpersist()


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: decided by the first level that rejects it."""
    out = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        out = F.when(~levels[i].accepts(key), F.lit(i % 2 == 1)).otherwise(out)
    return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/ ? #``, lower-cased, and then up to ``? #``; '' without one."""
    url, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return fold_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every ``host suffix + path prefix`` that a rule with a path of these lengths could be, longest first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    usable = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(usable, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    return F.reverse(F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct(F.length(k), k.alias("key")))))["key"]


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...],
    blocked_words: tuple[str, ...] = BLOCKED_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every page.

    The longest rule that fits decides (of equally long ones, the last in code-point order); without one, a
    page is blocked if its host name holds a blocked word between dots and hyphens, else allowed. Null URLs
    and those without ``://`` have an empty host and path and are allowed. Repeated rows are each judged, an
    empty table gives none, and other columns are ignored.
    """
    spark = pages.sparkSession
    lengths = sorted({len(r.path) for r in rules})
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keyed = parts.withColumns({"_keys": _rule_keys(F.col("host"), F.col("path"), lengths), "_words": F.split("host", r"[.-]")})
    sites = parts.select("host", F.substring("path", 1, max([0, *lengths])).alias("path")).distinct()
    rule_universe = sites.select(F.explode(_rule_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    word_universe = sites.select(F.explode(F.split("host", r"[.-]")).alias("key"))
    allowed = build_cascade(rule_universe, _keys(spark, [r.host + r.path for r in rules if r.verdict == "allow"]))
    blocked = build_cascade(rule_universe, _keys(spark, [r.host + r.path for r in rules if r.verdict == "block"]))
    words = build_cascade(word_universe, _keys(spark, list(blocked_words)))

    fits = F.filter("_keys", lambda k: is_listed(k, allowed) | is_listed(k, blocked))
    out = keyed.select(id_col, "host", "path", "_words", F.get(fits, F.lit(0)).alias("rule"))
    by_words = F.when(F.exists("_words", lambda w: is_listed(w, words)), "block").otherwise("allow")
    by_rule = F.when(is_listed(F.col("rule"), blocked), "block").otherwise("allow")
    return out.select(id_col, "host", "path", "rule", F.when(F.col("rule").isNull(), by_words).otherwise(by_rule).alias("verdict"))


def _keys(spark: SparkSession, keys: list[str]) -> DataFrame:
    return spark.createDataFrame([(k,) for k in keys], "key string")
