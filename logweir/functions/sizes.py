"""Convert response sizes between logged byte counts and the cleansed layer's ``32.9 KB`` format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.text import full_match

BYTES_PER_KB = 1000


def is_byte_count(size: Column) -> Column:
    return full_match(size, r"\d{1,15}")


def kb_text(size: Column) -> Column:
    """Format bytes as KB (``32900`` as ``32.9 KB``, ``0`` as ``0.0 KB``). Integer math avoids precision loss."""
    num_bytes = size.cast("bigint")
    whole_kb = F.call_function("div", num_bytes, F.lit(BYTES_PER_KB)).cast("string")
    remainder = num_bytes % BYTES_PER_KB
    decimals = F.when(remainder == 0, "0").otherwise(
        F.rtrim(F.lpad(remainder.cast("string"), 3, "0"), F.lit("0"))
    )
    return F.when(
        is_byte_count(size), F.concat(whole_kb, F.lit("."), decimals, F.lit(" KB"))
    )


def kb_bytes(text: Column) -> Column:
    """Parse a KB string into an exact byte count."""
    kilobytes = F.substring_index(text, " ", 1).cast("decimal(15,3)")
    return F.when(
        full_match(text, r"\d{1,12}\.\d{1,3} KB"),
        (kilobytes * BYTES_PER_KB).cast("bigint"),
    )
