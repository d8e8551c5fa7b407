"""Render conversations as training text with a loss mask, using vectorized byte operations.

A turn is rendered as ``<|role|>\\n`` + text + ``</s>\\n``. Any of the :data:`CONTROL_STRINGS` in a
role or text is escaped with a backslash after its first character, and existing backslashes are
doubled. This prevents a text from ending its turn or injecting another, and the original is always
recoverable.

Rendering avoids string concatenation. Segment lengths in a batch of turns are converted to offsets,
which determine each byte's output position. Each column is then scattered into a single buffer that
backs an Arrow array with one value per conversation.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    isnotnull,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockledger.llm.batches import (
    BLOCK_BYTES,
    byte_lengths,
    flat_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
)
from stockledger.llm.corpus import broadcast_if_small, or_empty, store
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.ranking import with_running_totals

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# The chat template's delimiters, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

# Conversations over this limit are split into parts of about this size.
PART_BYTES = 16 << 20

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, whole boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_AUDITS_PER_BATCH = 4096

_TURN = re.compile(
    "(.*?)".join(map(re.escape, (ROLE_OPEN, ROLE_CLOSE, TURN_END))), re.DOTALL
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def format_chats(
    df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` in turn order.

    Returns the rendered ``text`` and its ``loss_spans``: the half-open code point ranges covering
    messages from ``loss_roles``. Each conversation produces one row with ``whole`` set, unless it
    exceeds ``part_bytes``. In that case it is split across tasks, and its rows must be concatenated
    in ``part`` order. A single turn is never split, regardless of length.

    Null roles and texts are treated as empty. Null turns sort last, ties are broken by role and
    text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    Other columns are not read, and empty input returns an empty result.
    """
    normalized_df = df.select(
        col("conv_id").cast("bigint"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    sorted_df = (
        _assign_parts(normalized_df, part_bytes)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *_turn_order())
    )
    loss_role_array = pa.array(loss_roles, pa.string())

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            batch = pa.concat_batches([*pending, batch])
            # Buffer the last part, since it may continue in the next batch.
            if last_start := _part_starts(batch)[-1]:
                yield _assemble_parts(batch.slice(0, last_start), loss_role_array)
            pending = [batch.slice(last_start)]
        for batch in pending:
            yield _assemble_parts(batch, loss_role_array)

    return sorted_df.mapInArrow(format_batches, FORMATTED_SCHEMA)


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``whole``, splitting oversized conversations by cumulative byte size."""
    size = (
        octet_length("role")
        + octet_length("text")
        + len(ROLE_OPEN + ROLE_CLOSE + TURN_END)
    )
    is_large = (F.sum(size) > part_bytes) & (count("*") > 1)
    flags_df = df.groupBy("conv_id").agg(is_large.alias("is_huge"))
    large_df = broadcast_if_small(
        store(flags_df.where("is_huge").select("conv_id"), "huge-chats")
    )
    small_df = skew_safe_join(df, large_df, ["conv_id"], "left_anti")
    single_part_df = small_df.selectExpr("*", "0L AS part", "true AS whole")
    if large_df.isEmpty():
        return single_part_df
    order = [col("conv_id"), *_turn_order()]
    totals_df = with_running_totals(
        skew_safe_join(df, large_df, ["conv_id"], "semi"), order, {"end": size}
    )
    part = floor((col("end") - size) / part_bytes)
    return single_part_df.union(totals_df.select(*df.columns, part, lit(False)))


def _part_starts(turns: pa.RecordBatch) -> np.ndarray:
    conv_ids = turns["conv_id"]
    keys = (conv_ids.is_null(), conv_ids.fill_null(0), turns["part"])
    columns = [key.to_numpy(zero_copy_only=False) for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate(([True], key_changed)))


def _assemble_parts(turns: pa.RecordBatch, loss_roles: pa.Array) -> pa.RecordBatch:
    """Render a batch of sorted turns as one row per conversation part."""
    n_turns = turns.num_rows
    roles = escape(turns["role"])
    texts = escape(turns["text"])
    opening, closing, ending = (
        pa.repeat(m, n_turns) for m in (ROLE_OPEN, ROLE_CLOSE, TURN_END)
    )
    segments = (opening, roles, closing, texts, ending)
    text_index, stride = 3, len(segments)

    lengths = np.column_stack([byte_lengths(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for k, segment in enumerate(segments):
        source = flat_bytes(segment)
        shifts = byte_offsets[k:-1:stride] - lengths_to_offsets(lengths[:, k])[:-1]
        target[np.repeat(shifts, lengths[:, k]) + np.arange(len(source))] = source

    starts = _part_starts(turns)
    bounds = np.append(starts, n_turns)
    part_offsets = pa.py_buffer(byte_offsets[bounds * stride])
    rendered = pa.LargeStringArray.from_buffers(len(starts), part_offsets, buffer)

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
    )
    loss_mask = pc.is_in(turns["role"], loss_roles).to_numpy(zero_copy_only=False)
    part_base = np.repeat(char_offsets[starts * stride], np.diff(bounds))
    endpoints = [
        (char_offsets[text_index + i : -1 : stride] - part_base)[loss_mask]
        for i in (0, 1)
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(starts),
            "part": turns["part"].take(starts),
            "whole": turns["whole"].take(starts),
            "text": rendered.cast(pa.string()),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(loss_mask)[bounds], spans
            ),
        }
    )


def escape(texts: pa.Array) -> pa.Array:
    """Double existing backslashes, then escape each control string by inserting a backslash."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROL_STRINGS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts


def unescape(text: str) -> str:
    """Reverse the escaping applied by :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into unescaped (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


def audit_formatted_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over role, newline, text, newline for
    each turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. Conversations marked ``whole`` are audited within their partition; only
    multipart conversations are shuffled.
    """
    return_ddl = f"audit struct<{AUDIT_SCHEMA}>, unread struct<{FORMATTED_SCHEMA}>"
    schema = to_arrow_schema(StructType.fromDDL(return_ddl))

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            results = [
                (
                    {"audit": _audit_conversation(row["conv_id"], [row])}
                    if row["whole"]
                    else {"unread": row}
                )
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    rendered_df = formatted_df.select(*StructType.fromDDL(FORMATTED_SCHEMA).names)
    results = store(rendered_df.mapInArrow(audit_batches, return_ddl), "chat-audits")
    audits_df, parts_df = (
        results.where(isnotnull(c)).select(f"{c}.*") for c in results.columns
    )
    return audits_df.union(_audit_multipart_chats(parts_df))


def _audit_multipart_chats(formatted_df: DataFrame) -> DataFrame:
    """Audit each conversation by streaming its parts through one task, as hashing is sequential."""
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = rebatch_by_bytes(batches, "text", BLOCK_BYTES)
        parts = (part for batch in resized_batches for part in batch.to_pylist())
        conversations = itertools.groupby(parts, lambda part: part["conv_id"])
        audits = itertools.starmap(_audit_conversation, conversations)
        while rows := list(itertools.islice(audits, _AUDITS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], schema
            )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.select("conv_id", "text", "loss_spans").mapInArrow(
        audit_batches, AUDIT_SCHEMA
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = total_chars = 0
    for part in parts:
        rendered = part["text"]
        total_chars += len(rendered)
        for role, text in parse_turns(rendered):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(rendered[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        total_chars,
    )
