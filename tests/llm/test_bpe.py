"""Test BPE encoding and decoding against the tokenizers library and a naive pairwise merge implementation."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from billherald.llm import batches, bpe
from billherald.llm.bpe_trie import TrieEncoder
from billherald.llm.documents import read_table
from billherald.llm.queries import token_digests, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

EDGE_CASE_TEXTS = [
    "It's they're WE'LL don't ''s 'tis",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "3.14159 ½ Ⅷ ①",
    "a" * 333 + " " + "!" * 97 + " " + "ha" * 50,
    "".join(map(chr, range(0x300))),
    " ".join(map(chr, range(0x300))),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


def test_matches_reference_on_edge_cases_and_random_unicode(
    spark, library, monkeypatch
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 4000)
    rng = random.Random(1)
    blocks = [
        range(0x20, 0x7F),
        range(0x80, 0x3000),
        range(0x3000, 0xD800),
        range(0xE000, 0x1FB00),
        [0x20],
    ]
    random_texts = [
        "".join(chr(rng.choice(rng.choice(blocks))) for _ in range(60))
        for _ in range(300)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + random_texts), *EDGE_CASE_ROWS]
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, rows, 2), get_tokenizer_path()),
        get_tokenizer_path(),
    ).collect()
    encodings = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encodings
    ]
    assert sorted(map(tuple, decoded), key=repr) == sorted(expected, key=repr)


def test_readable_decoding_restores_normalized_words_and_skips_unknown_ids(
    spark, library
):
    ids = library.encode("Crème BRÛLÉE, 日本語 😀").ids
    encoded = spark.createDataFrame(
        [(1, [-1, *ids, None, 10**6]), (2, None)], "doc_id long, token_ids array<long>"
    )
    decoded = bpe.decode(encoded.coalesce(1), get_tokenizer_path(), readable=True)
    assert [row.decoded for row in decoded.collect()] == [
        "crème brûlée , 日本語 😀",
        "",
    ]


def test_trie_encoder_matches_naive_bpe_for_random_merges():
    rng = random.Random(2)
    for _ in range(60):
        vocab, merges = ["a", "b", "a$", "b$"], []
        while len(merges) < 25:
            left = rng.choice([token for token in vocab if "$" not in token])
            right = rng.choice(vocab)
            if left + right not in vocab:
                vocab.append(left + right)
                merges.append((left, right))
        encoder = TrieEncoder(
            {token: token_id for token_id, token in enumerate(vocab)}, merges, "$"
        )
        words = {
            "".join(rng.choices("aab", k=rng.randrange(1, 15))) for _ in range(100)
        }
        for word, token_ids in encoder.encode(words).items():
            parts = [*word[:-1], word[-1] + "$"]
            while candidates := [
                (merges.index(p), i)
                for i, p in enumerate(zip(parts, parts[1:]))
                if p in merges
            ]:
                _, index = min(candidates)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            assert [vocab[token_id] for token_id in token_ids] == parts


def test_token_digests_match_reference_on_sample_data(spark, data_root, library):
    data_dir, expected = f"{data_root}/sf0.001", []
    for row in read_table(spark, data_dir, "documents").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(token_digests(spark, data_dir).collect()) == sorted(expected)


def test_encode_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert (
        bpe.encode(make_documents_df(spark, []), get_tokenizer_path()).collect() == []
    )
    with pytest.raises(ValueError, match="word-end marks"):
        bpe.encode(
            make_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
