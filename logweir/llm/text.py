"""Word splitting and tokenization: column expressions and helpers for processing Arrow batches."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time, to keep its arrays small regardless of batch size.
_SLICE_BYTES = 1 << 17

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI")
_STANDALONE_TOKEN_FLAG = 1 << 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row. Spark may otherwise inline it into a lambda and re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate text to its first `count` words, preserving the original whitespace."""
    remainder = F.element_at(F.split(text, F.lit(WORD), (count + 1).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(remainder))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones by the byte size of ``text``. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(
            np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


class Tokenizer:
    """Split texts into lowercase, UTF-8 encoded alphanumeric tokens. Null produces no tokens.

    In scripts written without spaces, each character is a token. Characters are normalized through a lazily
    populated lookup table.
    """

    def __init__(self):
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def spaced(self, texts: pa.Array) -> list[bytes]:
        """Return each text as space-separated tokens, ready for ``split()``."""
        texts = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        normalized, ends = self._table.take(code_points), np.cumsum(
            [len(text) for text in texts]
        )
        if not normalized.all():
            uncached = np.unique(code_points[normalized == 0])
            self._table[uncached] = [
                self._fold(chr(code_point)) for code_point in uncached
            ]
            normalized = self._table.take(code_points)
        if len(standalone := np.flatnonzero(normalized >= _STANDALONE_TOKEN_FLAG)):
            normalized = np.insert(
                normalized % _STANDALONE_TOKEN_FLAG,
                np.r_[standalone, standalone + 1],
                ord(" "),
            )
            ends += 2 * np.searchsorted(standalone, ends)
        joined = str(normalized, "utf-32-le")
        return [
            joined[start:end].encode() for start, end in pairwise([0, *ends.tolist()])
        ]

    @staticmethod
    def _fold(character: str) -> int:
        if unicodedata.category(character)[0] not in "LNM":
            return ord(" ")
        is_standalone = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        lower = (
            character.casefold()
            if len(character.casefold()) == 1
            else character.lower()[0]
        )
        return ord(lower) + is_standalone * _STANDALONE_TOKEN_FLAG


def sanitize_utf8(column_name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences, which Spark accepts but Python workers cannot decode."""
    return F.make_valid_utf8(column_name).alias("text")
