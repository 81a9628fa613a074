"""Column expressions for IPv4 addresses."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.literals import literal_array
from logweir.functions.text import full_match

OCTET_MAX = 255
# Mock traffic addresses wrap around to this address after 255.255.255.255.
RESTART_ADDRESS = (10, 0, 0, 0)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def is_ipv4(text: Column) -> Column:
    """Check for a dotted-decimal IPv4 address: four octets from 0 to 255 without leading zeros."""
    return full_match(text, rf"{_OCTET}(?:\.{_OCTET}){{3}}")


def parse_octets(address: Column) -> Column:
    """Parse a valid IPv4 address into an array of four integer octets."""
    return F.split(address, r"\.").cast("array<int>")


def increment_address(octets: Column, steps: Column) -> Column:
    """Increment an address `steps` times, each time adding 1 to the rightmost octet below 255.

    There is no carry: octets saturate from right to left, so the cost is independent of `steps`.
    After 255.255.255.255, the address wraps around to `RESTART_ADDRESS`.
    """
    octet_cols = [F.get(octets, i) for i in range(4)]
    wrap_offset = sum(octet_cols, start=steps) - (4 * OCTET_MAX + 1)
    address_cycle = list(_iter_addresses_from(RESTART_ADDRESS))
    wrapped_address = F.get(
        literal_array(address_cycle, "string"),
        (wrap_offset % len(address_cycle)).cast("int"),
    )
    new_octets = []
    for i, octet in enumerate(octet_cols):
        unclamped = sum(octet_cols[i:], start=steps) - OCTET_MAX * (3 - i)
        new_octets.append(
            F.least(F.greatest(unclamped, octet), F.lit(OCTET_MAX)).cast("string")
        )
    return F.when(wrap_offset >= 0, wrapped_address).otherwise(
        F.concat_ws(".", *new_octets)
    )


def _iter_addresses_from(start: Sequence[int]) -> Iterator[str]:
    """The address and all that follow it, step by step, up to 255.255.255.255."""
    octets = list(start)
    yield ".".join(map(str, octets))
    for i in reversed(range(4)):
        while octets[i] < OCTET_MAX:
            octets[i] += 1
            yield ".".join(map(str, octets))
