"""Column expressions for text normalisation.

Everything here is a built-in Spark expression (Java regular expressions, higher-order array
functions), so it runs inside the JVM and whole-stage code generation; only stemming needs Python
(:mod:`topiary.functions.stemming`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: a run of ASCII digits, any '.'- or ','-separated digit groups, and the ASCII white space
# after it. Java's \d and \s are ASCII-only. The group loop is possessive so that long runs such as
# "1,1,1,..." cannot exhaust the regex engine's stack.
NUMBER_PATTERN = r"\d+(?:[.,]\d+)*+\s*"

# Runs of ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"

# Unicode default word boundaries (UAX #29) as a Java regular expression that matches whole word
# segments. Character classes follow the Word_Break property:
_EXT = r"[\p{M}\p{Cf}&&[^\u200B]]"  # Extend, Format and ZWJ: glued to the preceding character
# Code points of ideographs, kana and the South-East Asian scripts, which are not ALetter.
_NOT_ALETTER = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3006\u3007\u3021-\u3029\u3038-\u303A"
    r"\u3041-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\x{20000}-\x{3FFFF}"
)
# Latin letters, tested first because they are by far the most frequent.
_LATIN = r"a-zA-Z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_SINGLE = (  # ideographs, hiragana and South-East Asian letters: one segment per character
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3006\u3007\u3021-\u3029\u3038-\u303A"
    r"\u3041-\u309F\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}&&[^\p{M}\p{Nd}]&&\p{L}\p{Nl}]"
)
_KATAKANA = r"[\u30A1-\u30FA\u30FC-\u30FF\u31F0-\u31FF\uFF66-\uFF9D\u309B\u309C\u30A0\u3031-\u3035]"
_LETTER = rf"[{_LATIN}[\p{{IsAlphabetic}}&&[^\p{{M}}{_NOT_ALETTER}]]]"  # ALetter
_NUMERIC = r"\p{Nd}"
_EXTENDNUMLET = r"[_\p{Pc}\u202F]"  # underscore and other connector punctuation
# MidLetter plus MidNumLet and the apostrophe: may sit between two letters.
_MID_LETTER = r"[:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A.\u2018\u2019\u2024\uFE52\uFF07\uFF0E']"
# MidNum plus MidNumLet and the apostrophe: may sit between two digits.
_MID_NUM = (
    r"[,;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE10\uFE14\uFE50\uFE54\uFF0C\uFF1B"
    r".\u2018\u2019\u2024\uFE52\uFF07\uFF0E']"
)

_HEBREW = r"\u05D0-\u05EA\u05EF-\u05F2\uFB1D\uFB1F-\uFB4F"

# Marks after a character belong to it (WB4), so every class below is followed by any number of them. Most characters
# after a word are ASCII, which no mark is: one quick test then spares the slow ones.
_MARKS = rf"(?:(?![\x00-\x7F]){_EXT}++)?+"
# Letters and digits join in any order (WB5, WB8-10). A run of letters goes on over one MidLetter before another letter
# (WB6/7), a run of digits over one MidNum before another digit (WB11/12). What a joint needs on its left has just been
# matched, so nothing looks behind.
_LETTERS = rf"[{_LETTER}&&[^{_HEBREW}]]++{_MARKS}(?:{_MID_LETTER}{_MARKS}(?={_LETTER}))?+"
_DIGITS = rf"{_NUMERIC}++{_MARKS}(?:{_MID_NUM}{_MARKS}(?={_NUMERIC}))?+"
# Hebrew letters also join over a double quote (WB7b/c), and keep an apostrophe that ends the word (WB7a).
_HEBREW_LETTER = rf"[{_HEBREW}]{_MARKS}(?!'{_MARKS}(?!{_LETTER}))(?:{_MID_LETTER}{_MARKS}(?={_LETTER})|\"{_MARKS}(?=[{_HEBREW}]))?+"
_HEBREW_END = rf"[{_HEBREW}]{_MARKS}'"
_ALPHANUMERIC = rf"(?:(?:{_LETTERS}|{_DIGITS}|{_HEBREW_LETTER})++(?:{_HEBREW_END})?+|{_HEBREW_END})"
# Katakana joins katakana (WB13); connectors join anything to anything (WB13a/b), but nothing to a closing apostrophe.
_KANA = rf"(?:{_KATAKANA}{_MARKS})++"
_CONNECTED = rf"(?:{_EXTENDNUMLET}{_MARKS})++(?:{_ALPHANUMERIC}|{_KANA})?+"

# Most words are Latin letters up to a character that joins nothing; they need none of the above.
_PLAIN = rf"[{_LATIN}]++(?=[ \t\r\n,;!?()\"/\-]|\.[ \r\n]|\z)"

# Every loop is possessive, so no input can exhaust the regex engine's stack.
WORD_PATTERN = rf"{_PLAIN}|(?:{_ALPHANUMERIC}|{_KANA}|{_CONNECTED})(?:(?<!'){_CONNECTED})*+{_MARKS}|{_SINGLE}{_EXT}*+"

# A segment is a word when it holds a letter, a digit or an ideograph.
WORD_CONTENT_PATTERN = r"[\p{L}\p{Nd}\p{IsIdeographic}]"

# Connector punctuation (general category Pc) and the narrow no-break space: the ExtendNumLet class.
CONNECTORS = ("_", "\u203f", "\u2040", "\u2054", "\ufe33", "\ufe34", "\ufe4d", "\ufe4e", "\ufe4f", "\uff3f", "\u202f")

MAX_TOKEN_LENGTH = 255

# A redirect page: optional white space, "#redirect" in any case, optional white space, an optional
# colon, optional white space and "[[".
REDIRECT_PATTERN = r"^\s*(?i:#redirect)\s*:?\s*\[\["


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_numbers(text: Column | str) -> Column:
    """Delete numbers with their digit groups and trailing white space ('mp3 player' → 'mpplayer')."""
    return F.regexp_replace(_col(text), NUMBER_PATTERN, "")


def lowercase(text: Column | str) -> Column:
    """Lower-case every character by the Unicode default mapping, whatever the locale and its neighbours.

    A capital sigma always becomes a medial one; Spark's ``lower`` alone would make it a final one at a word's end.
    """
    return F.lower(F.replace(_col(text), F.lit("Σ"), F.lit("σ")))


def tokenize(text: Column | str, max_length: int = MAX_TOKEN_LENGTH) -> Column:
    """Word segments of a text (UAX #29) holding a letter, digit or ideograph, in order.

    Tokens longer than ``max_length`` characters are dropped; null text gives an empty array.
    """
    segments = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)
    # A segment starts with a letter, digit, katakana or connector; only those starting with a
    # connector can lack a letter or digit, so only they need the content test.
    return F.filter(
        segments,
        lambda t: (F.length(t) <= max_length)
        & (~F.substring(t, 1, 1).isin(*CONNECTORS) | t.rlike(WORD_CONTENT_PATTERN)),
    )


def split_whitespace(text: Column | str) -> Column:
    """Lower-case and split at runs of ASCII white space, dropping empty strings; null stays null."""
    parts = F.split(lowercase(text), ASCII_WHITESPACE)
    return F.filter(parts, lambda w: w != "")


def is_redirect(text: Column | str) -> Column:
    """True when the raw markup starts with a redirect directive; null for null text."""
    return _col(text).rlike(REDIRECT_PATTERN)


def normalize_stop_word(word: Column | str) -> Column:
    """Trim white space and lower-case; the result is compared with lower-cased terms."""
    return F.lower(F.regexp_replace(_col(word), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", ""))
