"""Porter (1980) suffix-stripping stemmer, in the variant of the author's own published program.

Differences from the paper's text that this variant makes, and that the rest of the library relies on:

* words of one or two characters are returned unchanged;
* step 2 maps ``bli`` to ``ble`` (instead of ``abli`` to ``able``) and adds ``logi`` to ``log``;
* only ``a e i o u`` are vowels, plus ``y`` when it follows a consonant; every other character,
  accented letters and apostrophes included, counts as a consonant.

The input is expected to be lower-cased already. This is a small per-word helper: the library only
ever calls it on the distinct words of a batch (see :mod:`topiary.functions.stemming`).
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _consonant_flags(word: str) -> list[bool]:
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(True if i == 0 else not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(flags: list[bool], end: int) -> int:
    """Number of vowel-consonant sequences in positions ``[0, end)``."""
    m = 0
    i = 0
    while i < end and flags[i]:
        i += 1
    while i < end:
        while i < end and not flags[i]:
            i += 1
        if i >= end:
            break
        while i < end and flags[i]:
            i += 1
        m += 1
    return m


def _has_vowel(flags: list[bool], end: int) -> bool:
    return not all(flags[:end])


def _double_consonant(word: str, flags: list[bool], end: int) -> bool:
    """The two characters before ``end`` are the same consonant."""
    return end >= 2 and word[end - 1] == word[end - 2] and flags[end - 1]


def _cvc(word: str, flags: list[bool], end: int) -> bool:
    """Positions ``end-3 .. end-1`` are consonant, vowel, consonant, the last not w, x or y."""
    if end < 3:
        return False
    if not flags[end - 1] or flags[end - 2] or not flags[end - 3]:
        return False
    return word[end - 1] not in "wxy"


# Step 2 and step 3 rules: (suffix, replacement), applied when the measure of the stem is positive.
# Within one step the first suffix the word ends with decides, whether or not the measure allows it.
_STEP2_RULES = {
    "a": (("ational", "ate"), ("tional", "tion")),
    "c": (("enci", "ence"), ("anci", "ance")),
    "e": (("izer", "ize"),),
    "l": (("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous")),
    "o": (("ization", "ize"), ("ation", "ate"), ("ator", "ate")),
    "s": (("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous")),
    "t": (("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")),
    "g": (("logi", "log"),),
}
_STEP3_RULES = {
    "e": (("icate", "ic"), ("ative", ""), ("alize", "al")),
    "i": (("iciti", "ic"),),
    "l": (("ical", "ic"), ("ful", "")),
    "s": (("ness", ""),),
}
# Step 4 suffixes, removed when the measure of the stem exceeds one; keyed by the penultimate letter.
_STEP4_SUFFIXES = {
    "a": ("al",),
    "c": ("ance", "ence"),
    "e": ("er",),
    "i": ("ic",),
    "l": ("able", "ible"),
    "n": ("ant", "ement", "ment", "ent"),
    "o": ("ion", "ou"),
    "s": ("ism",),
    "t": ("ate", "iti"),
    "u": ("ous",),
    "v": ("ive",),
    "z": ("ize",),
}


def _step1ab(w: str) -> str:
    if w.endswith("s"):
        if w.endswith("sses"):
            w = w[:-2]
        elif w.endswith("ies"):
            w = w[:-2]
        elif len(w) >= 2 and w[-2] != "s":
            w = w[:-1]
    if w.endswith("eed"):
        if _measure(_consonant_flags(w), len(w) - 3) > 0:
            w = w[:-1]
        return w
    if w.endswith("ed"):
        cut = 2
    elif w.endswith("ing"):
        cut = 3
    else:
        return w
    flags = _consonant_flags(w)
    if not _has_vowel(flags, len(w) - cut):
        return w
    w = w[:-cut]
    if w.endswith(("at", "bl", "iz")):
        return w + "e"
    flags = flags[: len(w)]
    if _double_consonant(w, flags, len(w)):
        return w if w[-1] in "lsz" else w[:-1]
    if _measure(flags, len(w)) == 1 and _cvc(w, flags, len(w)):
        return w + "e"
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(_consonant_flags(w), len(w) - 1):
        return w[:-1] + "i"
    return w


def _replace_by_rules(w: str, rules: tuple[tuple[str, str], ...]) -> str:
    for suffix, replacement in rules:
        if w.endswith(suffix):
            stem_len = len(w) - len(suffix)
            if _measure(_consonant_flags(w), stem_len) > 0:
                return w[:stem_len] + replacement
            return w
    return w


def _step2(w: str) -> str:
    if len(w) < 2:
        return w
    return _replace_by_rules(w, _STEP2_RULES.get(w[-2], ()))


def _step3(w: str) -> str:
    return _replace_by_rules(w, _STEP3_RULES.get(w[-1], ()))


def _step4(w: str) -> str:
    if len(w) < 2:
        return w
    for suffix in _STEP4_SUFFIXES.get(w[-2], ()):
        if w.endswith(suffix):
            stem_len = len(w) - len(suffix)
            if suffix == "ion" and not (stem_len > 0 and w[stem_len - 1] in "st"):
                continue
            if _measure(_consonant_flags(w), stem_len) > 1:
                return w[:stem_len]
            return w
    return w


def _step5(w: str) -> str:
    flags = _consonant_flags(w)
    if w.endswith("e"):
        m = _measure(flags, len(w))
        if m > 1 or (m == 1 and not _cvc(w, flags, len(w) - 1)):
            w = w[:-1]
            flags = flags[:-1]
    if w.endswith("l") and _double_consonant(w, flags, len(w)) and _measure(flags, len(w)) > 1:
        w = w[:-1]
    return w


def porter_stem(word: str) -> str:
    """Stem one lower-cased word."""
    if len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _step2(w)
    w = _step3(w)
    w = _step4(w)
    return _step5(w)
