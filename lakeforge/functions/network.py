"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits, nothing else.
IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# Addresses per coarse lookup bucket (a /16 block).
BLOCK_SIZE = 65536


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_int(address: Column | str) -> Column:
    """Integer form a*2^24 + b*2^16 + c*2^8 + d of a dotted IPv4 text.

    NULL for anything that is not exactly four groups of 1-3 digits with values
    0-255: padded text, IPv6, empty text and NULL all give NULL.  The text is
    split once and folded group by group; a group over 255 turns the sum NULL.
    """
    text = _col(address)
    folded = F.aggregate(
        F.split(text, r"\."), F.lit(0).cast("bigint"),
        lambda acc, part: acc * 256 + F.when(part.cast("int") <= 255, part.cast("bigint")))
    return F.when(text.rlike(IPV4_SHAPE), folded)


def ipv4_block(ip_int: Column | str, width: int = BLOCK_SIZE) -> Column:
    """Coarse equality key for range lookups: the integer address divided by ``width``."""
    return F.floor(_col(ip_int) / F.lit(width)).cast("bigint")
