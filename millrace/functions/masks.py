"""Rules that hide sensitive text. Null stays null, and nothing else becomes null."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    rpad,
    sha2,
    substring,
    unhex,
    when,
)

Mask = Callable[[Column], Column]

_SHA256_BLOCK_BYTES = 64


def keep_first_character(text: Column) -> Column:
    """The first character, then one asterisk for each further one."""
    return rpad(substring(text, 1, 1), length(text), "*")


def redact(text: Column) -> Column:
    """Three asterisks, which hide the length too."""
    return when(text.isNotNull(), "***")


def hmac_mask(secret: str) -> Mask:
    """A rule that replaces text with its HMAC-SHA256 (RFC 2104) in hexadecimal.

    Equal texts get equal tokens, so masked tables still join. Without the secret, a guessed
    value cannot be checked against a token. It is part of the query plan, so guard event logs.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")

    def keyed_digest(pad: int, message: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in key)), message), 256)

    return lambda text: keyed_digest(
        0x5C, unhex(keyed_digest(0x36, text.cast("binary")))
    )
