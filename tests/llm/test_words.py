"""Tests that word hashes are equal if and only if the lowercased words are equal."""

import random

import pyarrow as pa

from billherald.llm.words import lower_case_words
from tests.llm.corpus import EDGE_CASE_ROWS, split_words


def test_hashes_distinguish_words_of_any_length():
    rng = random.Random(1)
    similar_words = [
        "a" * length + suffix
        for length in range(50)
        for suffix in ("", "b", "B", "\x00", "é", "\x1c")
    ]
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "\t\r\n".join(rng.choices(similar_words, k=300)) for _ in range(9)
    ]
    hashes, offsets = lower_case_words(pa.array(["left out", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_blank_texts_produce_no_hashes():
    assert [list(part) for part in lower_case_words(pa.array(["", " "]))] == [
        [],
        [0, 0, 0],
    ]
