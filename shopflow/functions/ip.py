"""IPv4 text to number."""

from pyspark.sql import Column, functions as F

# One decimal octet 0-255 without leading zeros ('0' alone allowed).
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
STRICT_IPV4 = r"^" + _OCTET + r"\." + _OCTET + r"\." + _OCTET + r"\." + _OCTET + r"\z"


def ipv4_to_number(col: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a strict dotted IPv4 address, else null.

    IPv6 (also with an embedded IPv4 address), short forms, leading zeros, signs and inner spaces
    are rejected by the pattern, so the octet casts below never see bad text.
    """
    parts = F.split(col, r"\.")
    number = F.lit(0).cast("bigint")
    for i in range(4):
        number = number * F.lit(256) + F.element_at(parts, i + 1).cast("bigint")
    return F.when(col.rlike(STRICT_IPV4), number)
