"""Decryption of connection-style values: base64 of AES-128/192/256 in ECB mode over space-padded text.

The values carry no cipher padding: the plaintext is padded with spaces to whole 16-byte blocks.
Spark's ``aes_decrypt`` in ECB mode expects PKCS padding, so one extra block holding only PKCS padding
(the encryption of empty input under the same key) is appended before decrypting. The result is
decoded as UTF-8 and stripped of surrounding white space. Everything runs as built-in expressions.

The key is a value of a one-row table that the expressions look up, not a literal, so it appears neither
in results nor in the text of plans and logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_EDGES = r"^\s+|\s+$"


def _key_column(key: bytes | str) -> Column:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return SparkSession.active().createDataFrame([(bytearray(raw),)], "key binary").scalar()


def decrypt_bytes(value: Column, key: bytes | str) -> Column:
    """Raw plaintext bytes of one base64 ECB value (whole blocks, no cipher padding); null for a damaged value."""
    k = _key_column(key)
    padding_block = F.aes_encrypt(F.lit(b""), k, F.lit("ECB"), F.lit("PKCS"))
    cipher = F.concat(F.try_to_binary(value, F.lit("base64")), padding_block)
    return F.try_aes_decrypt(cipher, k, F.lit("ECB"), F.lit("PKCS"))


def decrypt_value(value: Column, key: bytes | str) -> Column:
    """Plaintext of one base64 ECB value, trimmed; null stays null.

    A value that is no base64, no whole number of blocks or no UTF-8 text under this key is damaged and gives
    null; others in the same column are decrypted all the same.
    """
    text = F.try_validate_utf8(decrypt_bytes(value, key).cast("string"))
    return F.when(value.isNotNull(), F.regexp_replace(text, WHITESPACE_EDGES, ""))


def decrypt_columns(df: DataFrame, columns: list[str], key: bytes | str) -> DataFrame:
    """Replace each named column by its decrypted, trimmed text."""
    return df.withColumns({c: decrypt_value(F.col(c), key) for c in columns})


def damaged_values(df: DataFrame, columns: list[str], key: bytes | str) -> DataFrame:
    """``column`` and ``damaged``: how many values of each named column can't be decrypted."""
    counts = [
        F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNotNull() & decrypt_value(F.col(c), key).isNull()).alias("damaged"))
        for c in columns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def encrypt_value(text: Column, key: bytes | str) -> Column:
    """Inverse of :func:`decrypt_value`: space-pad UTF-8 text to 16-byte blocks, AES-ECB, base64."""
    k = _key_column(key)
    raw = F.encode(text, "UTF-8")
    pad = (F.lit(16) - F.octet_length(raw) % 16) % 16
    padded = F.concat(raw, F.encode(F.repeat(F.lit(" "), pad), "UTF-8"))
    sealed = F.aes_encrypt(padded, k, F.lit("ECB"), F.lit("PKCS"))
    # PKCS adds one block of padding after whole blocks; drop it to keep the space-padded blocks only.
    blocks = F.substring(sealed, 1, F.octet_length(padded))
    return F.base64(blocks)
