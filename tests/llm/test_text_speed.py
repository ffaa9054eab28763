"""Quick ways to sort keys and to find words give what the plain ways give."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from topiary.llm import language_id, language_model, tokens


@pytest.mark.parametrize("top", [50, 2**40, 2**62])
def test_order_of_keys(top):
    keys = np.random.default_rng(5).integers(0, top, 3000)
    assert np.array_equal(keys[language_model._order(keys)], np.sort(keys))
    assert len(language_model._order(keys[:0])) == 0


def test_texts_are_hashed_in_small_pieces(monkeypatch):
    # Made-up texts, some of them larger than a piece.
    texts, sizes, piece = pa.array([f"word{i} " * (i * 30) for i in range(60)]), [], tokens._piece_tokens
    monkeypatch.setattr(tokens, "_piece_tokens", lambda data, *a: sizes.append(len(data)) or piece(data, *a))
    found = tokens.tokenize(texts)
    assert len(sizes) > 1 and found.counts.tolist() == [i * 30 for i in range(60)]
    assert np.array_equal(found.hashes, tokens.tokenize(texts, 1 << 30).hashes)


def test_words_are_runs_of_letters_in_all_scripts():
    every = "".join(chr(c) + " " * (c % 7 == 0) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    letters = "".join(c if c.isalpha() else " " for c in every.lower())
    assert language_id.words(every) == letters.split()


def test_every_repeat_of_a_word_counts():
    scores = {"ja": np.array([0.0, -3.0]), "yes": np.array([-3.0, 0.0])}
    model = language_id.LanguageModel(["de", "en"], np.zeros(2), scores, [{}, {}, {}, {"jaj": np.zeros(2)}])
    names, shares = language_id.judge(["ja ja yes", "yes 1 yes ja", None, "12"], model)
    assert names == ["de", "en", "und", "und"]
    assert shares == pytest.approx([1 / (1 + np.exp(-3))] * 2 + [0, 0])
