"""Pseudonymize personal data with keyed surrogates, keeping the text realistic without identifying anyone.

Detects names, e-mail addresses, phone, card, account and national ID numbers, IP addresses and secrets. Each entity
maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique and never match a real value
in the corpus. Given names are the exception: they all come from one gazetteer, so they may be swapped with each other.

Null and empty texts are returned unchanged, and long texts are scanned in full. IDs may be null or duplicated, and
identical texts produce identical results. When entities collide on a surrogate, the first in code-point order keeps
it. Empty input produces an empty result.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.entities import find_mentions
from logweir.llm.lookups import column, document_key, join_lookup, with_lookup_entry
from logweir.llm.personal_names import GIVEN_NAMES
from logweir.llm.replacements import Gazetteer, generate_surrogate, spell
from logweir.llm.text import let, sanitize_utf8, split_text_batches
from logweir.sources.scratch import checkpoint, materialize

_MAX_ATTEMPTS = 100
_MENTION_COLUMNS = (
    "start int, end int, written string, kind string, value string, gender string"
)


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: Gazetteer = GIVEN_NAMES
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add or overwrite ``n_replaced``, keeping other columns.

    Surrogates are deterministic for a given `key`, so treat it as being as sensitive as the data. `given_names` lists
    names by (script, gender) for detection and replacement. Real values are written to the shared scratch folder.
    """
    if not key:
        raise ValueError("surrogates need a key")
    mentions = materialize(find_personal_data(docs, given_names))
    entity = F.struct("kind", "value").alias("entity")
    surrogates = assign_surrogates(mentions, key, given_names).select(
        entity, "surrogate"
    )
    assigned = join_lookup(
        mentions.select("*", entity), surrogates, "entity", spread_by="doc"
    )
    edit = F.struct(
        "start",
        "end",
        F.arrow_udf(_format_surrogates, "string")("kind", "surrogate", "written").alias(
            "new"
        ),
    )
    edits = assigned.select("doc", edit.alias("edit")).groupBy("doc")
    joined, entry = with_lookup_entry(
        docs,
        document_key(),
        edits.agg(F.sort_array(F.collect_set("edit")).alias("edits")),
    )
    output_columns = {
        name: column(name) for name in docs.columns if name.lower() != "n_replaced"
    }
    output_columns["text"] = F.when(entry.isNull(), F.col("text")).otherwise(
        _apply_edits(sanitize_utf8(), entry.edits)
    )
    output_columns["n_replaced"] = F.coalesce(F.array_size(entry.edits), F.lit(0))
    return joined.select(*(expr.alias(name) for name, expr in output_columns.items()))


def find_personal_data(
    docs: DataFrame, given_names: Gazetteer = GIVEN_NAMES
) -> DataFrame:
    """Return one row per mention: the document key ``doc``, byte offsets ``start`` and ``end``, the matched text
    ``written``, and the entity's ``kind``, canonical ``value`` and ``gender``."""
    genders = {
        name.lower(): gender
        for (_, gender), names in given_names.items()
        for name in names
    }
    texts = docs.select(document_key().alias("doc"), sanitize_utf8())
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_MENTION_COLUMNS}"
    return texts.mapInArrow(partial(_find_mention_batches, genders), schema)


def assign_surrogates(
    mentions: DataFrame, key: bytes, given_names: Gazetteer = GIVEN_NAMES
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Candidates are generated for all entities in parallel. An entity is retried if its candidate loses a collision,
    is already assigned or matches a real value.
    """
    entities = checkpoint(
        mentions.groupBy("kind", "value").agg(F.mode("gender", True).alias("gender"))
    )
    reserved = entities.filter("kind != 'given_name'").select(
        "kind", F.col("value").alias("surrogate")
    )
    pending, assignments = entities, []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.mapInArrow(
            partial(_generate_surrogate_batches, key, attempt, given_names),
            "kind string, value string, surrogate string",
        )
        deduplicated = (
            candidates.filter("surrogate != value")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        accepted = checkpoint(
            deduplicated.join(reserved, ["kind", "surrogate"], "anti")
        )
        assignments.append(accepted.select("kind", "value", "surrogate"))
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = checkpoint(pending.join(accepted, ["kind", "value"], "anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} draws"
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted edits by byte offset. Character offsets would require rescanning the text for each edit."""

    def splice(data: Column) -> Column:
        def replacement_with_suffix(edit: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(edits, index + 1).start, F.length(data))
            return F.concat(
                edit.new,
                F.substr(data, edit.end + 1, next_start - edit.end).cast("string"),
            )

        return F.concat_ws(
            "",
            F.substr(data, F.lit(1), edits[0].start).cast("string"),
            F.transform(edits, replacement_with_suffix),
        )

    return let(text.cast("binary"), splice)


def _find_mention_batches(
    genders: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        mentions = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            char_offset, byte_offset = 0, 0
            for start, end, *entity in find_mentions(text or "", genders):
                start_byte = byte_offset + len(text[char_offset:start].encode())
                char_offset = end
                byte_offset = start_byte + len(text[start:end].encode())
                mentions.append(
                    (row_index, start_byte, byte_offset, text[start:end], *entity)
                )
        if mentions:
            row_indices, *columns = zip(*mentions)
            arrays = map(pa.array, columns, [pa.int32()] * 2 + [pa.string()] * 4)
            names = ["doc", "start", "end", "written", "kind", "value", "gender"]
            yield pa.record_batch(
                [batch["doc"].take(list(row_indices)), *arrays], names
            )


def _generate_surrogate_batches(
    key: bytes, attempt: int, given_names: Gazetteer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = [
            generate_surrogate(key, attempt, **entity, given_names=given_names)
            for entity in batch.to_pylist()
        ]
        yield batch.select(["kind", "value"]).append_column(
            "surrogate", pa.array(candidates, pa.string())
        )


def _format_surrogates(
    kinds: pa.Array, surrogates: pa.Array, written: pa.Array
) -> pa.Array:
    return pa.array(
        map(spell, kinds.to_pylist(), surrogates.to_pylist(), written.to_pylist()),
        pa.string(),
    )
