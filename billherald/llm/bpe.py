"""Encode documents to token ids and decode them, using a tokenizer file in the ``tokenizers`` library format.

The file must define a lowercasing byte-level BPE with an end-of-word suffix. Each task splits its text into words,
encodes each distinct word once with :mod:`billherald.llm.bpe_trie`, and reuses the ids for every occurrence. No
shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from billherald.llm.batches import (
    as_list_array,
    as_numpy,
    map_column,
    lengths_to_offsets,
)
from billherald.llm.bpe_trie import TrieEncoder
from billherald.llm.documents import select_texts
from billherald.llm.words import split_words

MAX_TOKENIZER_BYTES = 64 << 20

_WORD_CACHE_SIZE = 300_000
# Printable Latin is already normalized, can be lowercased per character (except U+0130, the dotted I), and has the
# same character categories in all Unicode versions.
_NOT_PLAIN_LATIN = r"[^!-~\x{A1}-\x{12F}\x{131}-\x{24F}]"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``token_ids``, without adding special tokens, truncating or padding.

    Special token strings in the text are encoded as those tokens. Null or blank text produces no tokens.

    Null or duplicate ids, duplicate rows and very long texts are processed normally. Extra columns are ignored,
    and empty input produces an empty result.
    """
    broadcast = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = select_texts(documents)
    return map_column(
        texts,
        "text",
        lambda batch: {"token_ids": _get_codec(broadcast).encode(batch)},
        "token_ids array<int>",
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``token_ids`` and the space-separated token strings as ``decoded``.

    If ``readable`` is set, ``decoded`` holds the normalized text as space-separated words instead. Special tokens are
    kept, out-of-vocabulary ids are skipped, and a null array is treated as empty.
    """
    broadcast = _broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batch(token_ids: pa.ListArray) -> dict[str, pa.Array]:
        return {
            "token_ids": token_ids,
            "decoded": _get_codec(broadcast).decode(token_ids, readable),
        }

    ids = encoded.selectExpr("doc_id", "CAST(token_ids AS array<int>)")
    return map_column(
        ids, "token_ids", decode_batch, "token_ids array<int>, decoded string"
    )


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass to audit an export, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` uses the on-disk format that training jobs read: little-endian unsigned 32-bit integers.
    """
    broadcast = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array | list]:
        token_ids = _get_codec(broadcast).encode(texts)
        packed = [ids.astype("<u4").tobytes() for ids in as_numpy(token_ids)]
        return {
            "packed_ids": packed,
            "decoded": _get_codec(broadcast).decode(token_ids, readable=False),
        }

    return map_column(
        select_texts(documents),
        "text",
        round_trip_batch,
        "packed_ids binary, decoded string",
    )


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    source = Path(path).read_text(encoding="utf-8")
    spec = json.loads(source)
    steps = [
        step["type"]
        for step in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    ]
    normalizers = (spec.get("normalizer") or {}).get("normalizers")
    if (
        normalizers != _NORMALIZERS
        or steps != ["Split", "ByteLevel"]
        or not spec["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-level BPE with word-end marks"
        )
    return spark.sparkContext.broadcast({"source": source})


def _get_codec(broadcast: Broadcast) -> _Codec:
    """Return the codec, caching it in the broadcast value, which each Python worker reuses across tasks."""
    return broadcast.value.setdefault("codec", _Codec(broadcast.value["source"]))


class _Codec:
    """Encoder and decoder whose lookup tables are built lazily from the tokenizer file."""

    def __init__(self, source: str):
        self._source = source

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def decode(self, token_ids: pa.ListArray, readable: bool) -> pa.Array:
        ids, vocab_tokens, end_of_word_suffix = self._spellings
        indices = pc.index_in(token_ids.flatten(), ids)
        offsets = lengths_to_offsets(
            as_numpy(pc.fill_null(pc.list_value_length(token_ids), 0))
        )
        tokens = as_list_array(
            vocab_tokens.take(indices.drop_null()),
            lengths_to_offsets(as_numpy(indices.is_valid()))[offsets],
        )
        if not readable:
            return pc.binary_join(tokens, " ")
        texts = as_numpy(
            pc.replace_substring(pc.binary_join(tokens, ""), end_of_word_suffix, " ")
        )
        to_bytes = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}
        return pa.array(
            [
                s.rstrip(" ")
                .translate(to_bytes)
                .encode("latin-1")
                .decode(errors="replace")
                for s in texts
            ]
        )

    @cached_property
    def _encoder(self) -> _Encoder:
        return _Encoder(json.loads(self._source))

    @cached_property
    def _spellings(self) -> tuple[pa.Array, pa.Array, str]:
        spec = json.loads(self._source)
        vocab = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        return (
            pa.array(vocab.values(), pa.int32()),
            pa.array(vocab.keys()),
            spec["model"]["end_of_word_suffix"],
        )


class _Encoder:
    """Batch encoder that caches the first words it sees, which tend to include the most frequent ones."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._trie = TrieEncoder(model["vocab"], merges, model["end_of_word_suffix"])
        self._remembered = {
            token["content"]: (token["id"],) for token in spec["added_tokens"]
        }
        self._specials = [
            re.escape(token)
            for token in sorted(self._remembered, key=len, reverse=True)
        ]
        self._word_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        preprocessing_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._unicode_rules = tokenizers.Tokenizer.from_str(
            json.dumps(preprocessing_spec)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_words(texts)
        words = chunks.respelled(self._normalized_words(chunks.vocabulary))
        distinct_words = as_numpy(words.vocabulary).tolist()
        ids = list(map(self._remembered.get, distinct_words))
        cache_misses = {
            index: _to_byte_level(distinct_words[index])
            for index, cached in enumerate(ids)
            if cached is None
        }
        encodings = self._trie.encode(cache_misses.values())
        for index, word in cache_misses.items():
            ids[index] = encodings[word]
        cacheable = (
            (distinct_words[index], ids[index])
            for index, word in cache_misses.items()
            if len(word) <= 32
        )
        self._remembered.update(
            islice(cacheable, _WORD_CACHE_SIZE - len(self._remembered))
        )
        return as_list_array(*words.expand(pa.array(ids, pa.list_(pa.int32()))))

    def _normalized_words(self, chunks: pa.Array) -> pa.Array:
        """Normalize each ASCII-whitespace-delimited chunk into space-separated words and special tokens."""
        fast_path_words = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._word_pattern, r"\0 "
        )
        needs_slow_path = pc.match_substring_regex(
            chunks, "|".join([_NOT_PLAIN_LATIN, *self._specials])
        )
        slow_path_words = [
            " ".join(self._split_carefully(chunk))
            for chunk in as_numpy(chunks.filter(needs_slow_path))
        ]
        return pc.replace_with_mask(
            fast_path_words, needs_slow_path, pa.array(slow_path_words, chunks.type)
        )

    def _split_carefully(self, chunk: str) -> Iterator[str]:
        """Pre-tokenize with ``tokenizers``, whose Unicode tables are needed for exact results on non-Latin text."""
        for index, part in enumerate(
            re.split(f"({'|'.join(self._specials) or '(?!)'})", chunk)
        ):
            if index % 2:
                yield part
            else:
                text = self._unicode_rules.normalizer.normalize_str(part)
                yield from (
                    text[slice(*span)]
                    for _, span in self._unicode_rules.pre_tokenizer.pre_tokenize_str(
                        text
                    )
                )


def _to_byte_level(word: str) -> str:
    return (
        word
        if word.isascii() and word.isprintable()
        else word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )
