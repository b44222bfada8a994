"""IPv4 helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def ipv4_to_long(ip: Column) -> Column:
    """a.b.c.d -> a*2^24 + b*2^16 + c*2^8 + d; NULL when not a dotted IPv4 address."""
    octets = [F.regexp_extract(ip, _IPV4, i).try_cast("long") for i in range(1, 5)]
    valid = ip.rlike(_IPV4)
    for octet in octets:
        valid = valid & (octet <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)
