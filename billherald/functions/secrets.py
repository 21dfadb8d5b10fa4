"""Keyed hashing and authenticated encryption of columns."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    lit,
    sha2,
    try_aes_decrypt,
    unhex,
)

from billherald.functions.text import null_to_empty, stripped

SHA256_BLOCK_BYTES = 64
# HMAC ipad and opad bytes, XORed with the key for the inner and outer hashes (RFC 2104).
INNER_MASK, OUTER_MASK = 0x36, 0x5C
AES_KEY_BYTES = (16, 24, 32)


def _secret_column(secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery, since a literal would leak into query plans and event logs."""
    return (
        SparkSession.active().createDataFrame(pa.table({"secret": [secret]})).scalar()
    )


def hmac_sha256(text: Column, key: bytes) -> Column:
    """Return the HMAC-SHA256 of UTF-8 text as lowercase hex, or null for null input."""
    if not key:
        raise ValueError("A hashing key is required")
    if len(key) > SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        _secret_column(bytes(b ^ mask for b in padded_key))
        for mask in (INNER_MASK, OUTER_MASK)
    )
    inner_digest = unhex(sha2(concat(inner_key, text.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def hash_account(ban: Column | str, key: bytes) -> Column:
    """Pseudonymize a BAN for the contact history, ignoring leading and trailing whitespace."""
    return hmac_sha256(stripped(null_to_empty(ban)), key)


def _aes_key_column(key: bytes) -> Column:
    if len(key) not in AES_KEY_BYTES:
        raise ValueError("An encryption key has 16, 24 or 32 bytes")
    return _secret_column(key)


def encrypt(plaintext: Column, key: bytes) -> Column:
    """Encrypt text with AES-GCM using a fresh random nonce."""
    return aes_encrypt(plaintext, _aes_key_column(key), lit("GCM"))


def decrypt(ciphertext: Column, key: bytes) -> Column:
    """Decrypt to a string, raising an error if the ciphertext was tampered with or the key is wrong."""
    return aes_decrypt(ciphertext, _aes_key_column(key), lit("GCM")).cast("string")


def try_decrypt(ciphertext: Column, key: bytes) -> Column:
    """Decrypt to a string, returning null if the ciphertext was tampered with or the key is wrong."""
    return try_aes_decrypt(ciphertext, _aes_key_column(key), lit("GCM")).cast("string")
