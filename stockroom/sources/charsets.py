"""Decoding text delivered as raw bytes in an undeclared legacy charset.

One charset is chosen for the whole table: the first, in preference
order, under which every non-null value decodes without error.  The
validity of each candidate is counted in a single aggregate over the
table (one scan, map-side partial counts), then every row is decoded
with the winner using Spark's own ``decode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate charsets in the order they are tried, after an optional preferred one.
DEFAULT_CHARSETS = ("UTF-8", "windows-1252", "ISO-8859-1", "IBM850")

# Bytes (hex) that windows-1252 leaves undefined; any of them makes it fail.
WINDOWS_1252_UNDEFINED = ("81", "8D", "8F", "90", "9D")


def _invalid(charset: str, raw: F.Column) -> F.Column:
    """True when ``raw`` cannot be decoded under ``charset``."""
    name = charset.upper().replace("_", "-")
    if name in ("UTF-8", "UTF8"):
        return ~F.is_valid_utf8(raw)
    if name in ("WINDOWS-1252", "CP1252", "WIN1252"):
        pattern = "^(..)*(" + "|".join(WINDOWS_1252_UNDEFINED) + ")"
        return F.hex(raw).rlike(pattern)
    # ISO-8859-1 and IBM850 map every byte to a character.
    return F.lit(False)


def choose_charset(df: DataFrame, col: str, charsets: Sequence[str]) -> str:
    """The first charset under which all non-null values of ``col`` decode."""
    raw = F.col(col)
    counts = df.where(raw.isNotNull()).agg(
        *[F.count_if(_invalid(c, raw)).alias(f"c{i}") for i, c in enumerate(charsets)]
    ).collect()[0]
    for i, c in enumerate(charsets):
        if counts[f"c{i}"] == 0:
            return c
    raise ValueError(f"no charset in {list(charsets)} decodes every value of {col}")


# Charsets Spark's ``decode`` supports without legacy settings.
NATIVE = {"UTF-8": "UTF-8", "UTF8": "UTF-8", "ISO-8859-1": "ISO-8859-1", "LATIN1": "ISO-8859-1", "US-ASCII": "US-ASCII"}

# Single-byte code pages decoded through ISO-8859-1 plus a character map.
# The maps are derived from Python's codec for the code page, byte by byte.
CODE_PAGES = {"WINDOWS-1252": "cp1252", "CP1252": "cp1252", "WIN1252": "cp1252", "IBM850": "cp850", "CP850": "cp850", "DOS850": "cp850"}


def _high_byte_map(codec: str) -> tuple[str, str]:
    src, dst = [], []
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode(codec)
        except UnicodeDecodeError:
            continue
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst)


def decode_column(raw: F.Column, charset: str) -> F.Column:
    """Decode bytes natively: ``decode`` for UTF-8/Latin-1, else Latin-1 plus ``translate``.

    Every byte decodes to one character under ISO-8859-1, so translating
    the high half to the code page's characters gives the code page's
    decoding without enabling Java's legacy charsets.
    """
    name = charset.upper().replace("_", "-")
    if name in NATIVE:
        return F.decode(raw, NATIVE[name])
    if name in CODE_PAGES:
        src, dst = _high_byte_map(CODE_PAGES[name])
        return F.translate(F.decode(raw, "ISO-8859-1"), src, dst)
    return F.decode(raw, charset)


def decode_legacy_text(
    df: DataFrame,
    col: str,
    out_col: str = "name",
    preferred: str | None = None,
    charsets: Sequence[str] = DEFAULT_CHARSETS,
) -> DataFrame:
    """Add ``out_col`` (decoded text, null for null bytes) and ``charset`` (the table's choice)."""
    order = ([preferred] if preferred else []) + [c for c in charsets if c != preferred]
    chosen = choose_charset(df, col, order)
    return df.withColumn(out_col, decode_column(F.col(col), chosen)).withColumn("charset", F.lit(chosen))
