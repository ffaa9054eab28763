"""Quality rules: a table of thresholds compiled into one projection, without user functions.

Every measure is a ratio over the whole text. The threshold table names a measure and the range it
may lie in; :func:`apply_rules` turns the table into one ``select``, so a corpus is judged in a single
scan with no shuffle, and a rule is changed by changing the table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiary.llm.expressions import bind, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "that", "is", "with", "for", "it", "on", "as", "was", "be", "are",
    "der", "die", "und", "das", "ist", "nicht", "von", "mit", "den", "ein", "eine", "zu", "auf", "im",
    "le", "la", "les", "et", "des", "un", "une", "est", "que", "dans", "pour", "qui", "du",
    "el", "los", "las", "y", "en", "de", "por", "con", "para", "una", "se", "del",
)

SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?{}[]=\\^~_@"  # characters that prose uses sparingly


@dataclass(frozen=True)
class Threshold:
    """A document passes when ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("word_length", "mean_word_length", 2.0, 14.0),
    Threshold("symbols", "symbols_per_word", high=0.1),
    Threshold("marks", "marks_per_word", high=0.3),
    Threshold("stop_words", "stop_word_ratio", low=0.04),
    Threshold("duplicate_lines", "duplicate_line_ratio", high=0.5),
    Threshold("unfinished_lines", "ellipsis_line_ratio", high=0.4),
    Threshold("bullets", "bullet_line_ratio", high=0.9),
)


_POSITION = 2**28  # more words than a text can hold


def _repeated_window_words(w: Column, window: int) -> Column:
    """How many words lie in a ``window``-word sequence that the array holds at least twice.

    One number per window holds 36 bits of its hash above its position. Sorted, equal windows are
    neighbours; neighbours with equal hash bits are then compared word by word.
    """
    starts = F.sequence(F.lit(0), F.size(w) - window)
    keys = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]).bitwiseAND(-_POSITION) + i)

    def covered(s: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            i, j = a.bitwiseAND(_POSITION - 1).cast("int"), b.bitwiseAND(_POSITION - 1).cast("int")
            equal = a.bitwiseXOR(b) < _POSITION
            equal = equal & (a.bitwiseXOR(b) >= 0)
            for k in range(window):
                equal = equal & (F.get(w, i + k) == F.get(w, j + k))
            return equal

        twice = F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
        positions = F.transform(twice, lambda x: x.bitwiseAND(_POSITION - 1).cast("int"))
        return F.size(F.array_distinct(F.flatten(F.transform(positions, lambda i: F.array(*[i + k for k in range(window)])))))

    return F.when(F.size(w) > window, bind(F.sort_array(keys), covered)).otherwise(0)


def text_counts(text: Column | str = "text", stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Counts of a whole text as a struct; a null text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols`` and ``n_marks``, characters of
    SYMBOLS and MARKS; ``n_stop_words``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to
    an earlier one; ``n_ellipsis_lines`` and ``n_bullet_lines``; ``n_repeat_words``, words in 3-word
    windows that occur at least twice.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    count = lambda chars: F.regexp_count(text, F.lit("[" + re.escape(chars) + "]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n"),
            F.length(F.array_join(w, "")).alias("chars"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*stop_words))).alias("stops"),
            _repeated_window_words(w, 3).alias("repeats"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("dups"),
            F.size(F.filter(x, lambda s: F.rtrim(s).endswith("...") | F.rtrim(s).endswith("…"))).alias("ellipsis"),
            F.size(F.filter(x, lambda s: F.substring(F.ltrim(s), 1, 1).isin("-", "*", "•"))).alias("bullets"),
        )

    counts = bind(
        F.struct(bind(words(text), of_words).alias("w"), bind(lines, of_lines).alias("l")),
        lambda c: F.struct(
            *[
                value.cast("bigint").alias(name)
                for name, value in {
                    "n_words": c["w"]["n"],
                    "word_chars": c["w"]["chars"],
                    "n_symbols": count(SYMBOLS),
                    "n_marks": count(MARKS),
                    "n_stop_words": c["w"]["stops"],
                    "n_lines": c["l"]["n"],
                    "n_dup_lines": c["l"]["dups"],
                    "n_ellipsis_lines": c["l"]["ellipsis"],
                    "n_bullet_lines": c["l"]["bullets"],
                    "n_repeat_words": c["w"]["repeats"],
                }.items()
            ]
        ),
    )
    return counts


def measures(c: Column) -> dict[str, Column]:
    """The ratios that thresholds may name, from a struct of :func:`text_counts`; 0 for an empty text."""
    ratio = lambda a, b: F.coalesce(F.try_divide(c[a].cast("double"), c[b]), F.lit(0.0))
    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "marks_per_word": ratio("n_marks", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
    }


def apply_rules(
    docs: DataFrame,
    thresholds: tuple[Threshold, ...] = THRESHOLDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Judge every document: its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    3-word sequences that the text repeats. ``failed_rules`` lists the thresholds a document breaks, in
    table order. Null and empty texts have zero counts and are not kept. Repeated rows are each judged,
    an empty table gives none, and columns other than the two named are ignored.
    """
    judged = docs.select(F.col(id_col), text_counts(F.col(text_col)).alias("c"))
    values = measures(F.col("c"))
    unknown = {t.measure for t in thresholds} - set(values)
    if unknown:
        raise ValueError(f"no such measure: {sorted(unknown)}")
    broken = []
    for t in thresholds:
        bad = F.lit(False)
        if t.low is not None:
            bad = bad | (values[t.measure] < t.low)
        if t.high is not None:
            bad = bad | (values[t.measure] > t.high)
        broken.append(F.when(bad, F.lit(t.name)))
    n, repeats = F.col("c.n_words"), F.col("c.n_repeat_words")
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    out = judged.select(
        id_col,
        "c.*",
        ((n < min_words) | (100 * repeats > max_repeat_percent * n)).alias("base_failed"),
        failed.alias("failed_rules"),
    )
    return out.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
