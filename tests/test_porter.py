"""Porter stemmer: the paper's examples and the published program's own variations."""

import pyarrow as pa
import pytest

from topiary.functions import stemming
from topiary.functions.porter import porter_stem

PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit",
    "radicalli": "radic", "differentli": "differ", "vileli": "vile", "analogousli": "analog",
    "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
    "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
    "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "oscillators": "oscil",
}

# Where the author's program departs from the paper's text.
PROGRAM_VARIANT = {
    "is": "is", "as": "as", "possibly": "possibl", "archaeology": "archaeolog", "conformabli": "conform",
    "this": "thi", "was": "wa", "john'": "john'", "john's": "john'",
}


@pytest.mark.parametrize("word,stem", sorted({**PAPER_EXAMPLES, **PROGRAM_VARIANT}.items()))
def test_stem(word: str, stem: str) -> None:
    assert porter_stem(word) == stem


def test_short_words_unchanged() -> None:
    for w in ["a", "é", "ys", "ss"]:
        assert porter_stem(w) == w


def test_non_ascii_letters_are_consonants() -> None:
    # "ö" is a consonant, so "bö" + "ing" has no vowel in the stem and keeps its suffix.
    assert porter_stem("bröing") == "bröing"
    assert porter_stem("thorés") == "thoré"


def test_memo_of_stems_stays_small():
    for first in range(0, 300_000, 10_000):
        stemming.stem_words([f"w{i}" for i in range(first, first + 10_000)])
    assert len(stemming._process_memo()) <= 110_000


def test_a_batch_of_many_words_is_stemmed_in_pieces():
    # Made-up words, no two alike but the last of each document.
    batch = pa.array([None, [], *([f"v{i}x{j}" for j in range(250)] + ["cats", None] for i in range(1_000))], pa.list_(pa.string()))
    pieces = list(stemming.stem_arrow_pieces(batch))
    assert max(map(len, pieces)) <= 500 and len(stemming._process_memo()) <= 120_000
    found = pa.concat_arrays(pieces).to_pylist()
    assert found[:2] == [None, []] and found[2:] == [[porter_stem(w) for w in words[:-1]] + [None] for words in batch.to_pylist()[2:]]
