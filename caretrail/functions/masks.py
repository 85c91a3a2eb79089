"""Masks for personal fields.

All masks are built-in expressions. The keyed hash is HMAC-SHA-256 composed from
``sha2`` over binary: the padded key blocks are constants computed once on the
driver, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.functions._col import as_column

_SHA256_BLOCK = 64


def mask_hash(c: Column | str, salt: str | None = None) -> Column:
    """SHA-256 of the UTF-8 text as 64 lower-case hex characters; NULL stays NULL.

    Unsalted by default (equal ids stay equal across runs and tables); with
    ``salt`` it is the keyed :func:`keyed_hash`.
    """
    if salt:
        return keyed_hash(c, salt)
    return F.sha2(as_column(c), 256)


def mask_constant(token: str) -> Column:
    """The same token for every row, NULL rows included."""
    return F.lit(token)


def mask_null(dtype: T.DataType | str = T.StringType()) -> Column:
    """A NULL of the column's type."""
    return F.lit(None).cast(dtype)


def _quote_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def mask_digits(c: Column | str, char: str = "*") -> Column:
    """Each ASCII digit 0-9 becomes ``char``; length, letters, punctuation and NULL are kept."""
    return F.regexp_replace(as_column(c), "[0-9]", _quote_replacement(char))


def _hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _SHA256_BLOCK:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def keyed_hash(c: Column | str, salt: str) -> Column:
    """HMAC-SHA-256 of the UTF-8 text keyed with the UTF-8 ``salt``, as lower-case hex.

    Unlike :func:`mask_hash`, outsiders cannot reverse it by hashing every possible id.
    """
    inner_pad, outer_pad = _hmac_pads(salt.encode("utf-8"))
    message = F.encode(as_column(c), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.when(message.isNotNull(), F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def days_to_shift(c: Column | str, salt: str) -> Column:
    """Days, 1 to 365, by which all dates of one patient id move back; secret as long as ``salt`` is."""
    digest = keyed_hash(F.concat(F.lit("shift:"), as_column(c)), salt)
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 365 + 1).cast("int")
