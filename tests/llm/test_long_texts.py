"""Long texts are read in pieces; where they are cut does not change any result."""

import hashlib
import random

import pytest

from eventide.llm import texts
from eventide.llm.filter_audit import failures
from eventide.llm.fingerprints import fingerprint
from eventide.llm.repeats import collapsed, fragments
from eventide.llm.texts import hashes, word_lists


def made():
    rnd = random.Random(9)
    for n in (0, 1, 2, 3, 60, 300):
        for _ in range(20):
            yield "".join(rnd.choice(["a", "b", "É", "Longer#"]) * rnd.randrange(1, 4) + rnd.choice([" ", "\n\t ", " \x0b"]) for _ in range(n)) + rnd.choice(["", "end"])


@pytest.mark.parametrize("piece", [1, 5, 64])
def test_pieces_do_not_change_results(monkeypatch, piece):
    for text in made():
        monkeypatch.setattr(texts, "PIECE", 4_000_000)
        runs = [(0, 7, 2), (3, 40, 9)]
        whole = fingerprint(text), failures(text), collapsed(text, runs)
        monkeypatch.setattr(texts, "PIECE", piece)
        assert (fingerprint(text), failures(text), collapsed(text, runs)) == whole
        data = text.encode()
        assert [w for words in word_lists(data) for w in words] == data.split()
        assert all(len(words) <= piece + 3 for words in word_lists(data, 2))
        kept = [w for i, w in enumerate(data.split()) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert whole[2] == hashlib.sha256(b" ".join(kept)).digest()


def test_a_text_of_a_million_words():
    words = [b"%d" % (i % 50_000) for i in range(200_000)] + [b"x%d" % i for i in range(800_000)]
    (found,) = fragments([hashes(words)])
    assert {p for p, _, _ in found} == {50_000} and min(s for _, s, _ in found) == 0 and max(e for _, _, e in found) == 200_000
