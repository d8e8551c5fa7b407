"""Encode conversations as byte strings of turn ids, split into segments of bounded length.

Each turn's role and text are hashed to a 128-bit id. A key is a context followed by a sequence of
these ids, all fixed-width and big-endian. Most conversations fit in one key with an empty context.
Very long ones are split into segments, each with a digest of all preceding turns as its context.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lag,
    lead,
    length,
    lit,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from stockledger.frames import union_all
from stockledger.functions.windows import cumulative_frame
from stockledger.llm.corpus import broadcast_if_small, or_empty, split_words, store
from stockledger.operators.ranking import with_running_totals

TURN_BYTES = 16
SEGMENT_KEY = ["conv_id", "depth"]


def conversation_keys(
    turns: DataFrame, conversations: DataFrame | None, segment_size: int
) -> DataFrame:
    """Materialize each segment's ``key``, start ``depth`` and per-turn word counts (``words``).

    A full segment is always followed by another, possibly empty, whose context is in ``onward``.
    """
    df = _turn_ids(turns, conversations)
    turn_counts = df.groupBy("conv_id").agg(count("turn").alias("n_turns"))
    long_convs = store(
        turn_counts.filter(col("n_turns") >= segment_size), "long-conversations"
    )
    if long_convs.isEmpty():
        null_contexts = dict.fromkeys(("context", "onward"), lit(None).cast("binary"))
        segments = _aggregate_segments(df.selectExpr("*", "0L AS depth")).withColumns(
            null_contexts
        )
    else:
        long_convs = broadcast_if_small(long_convs)
        split_df = store(
            _aggregate_segments(_with_depth(df, long_convs, segment_size)), "segments"
        )
        segments = split_df.join(
            _cumulative_digests(split_df.join(long_convs, "conv_id", "left_semi")),
            SEGMENT_KEY,
            "left",
        )
    key = concat(coalesce("context", lit(bytes(TURN_BYTES))), "ids").alias("key")
    return store(
        segments.select(*SEGMENT_KEY, key, "words", "onward"), "conversation-keys"
    )


def _turn_ids(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Materialize each ``turn`` without its text, plus a null turn per row of ``conversations``."""
    role, text = or_empty("role"), or_empty("text")
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    turn = struct(
        col("turn").alias("number"),
        role.alias("role"),
        substring(digest, 1, TURN_BYTES).alias("id"),
        size(split_words(text)).alias("n_words"),
    )
    conv_id = col("conv_id").cast("bigint")
    df = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        df = union_all([df, conversations.select(conv_id)])
    return store(df.filter("conv_id IS NOT NULL"), "turn-ids")


def _with_depth(df: DataFrame, long_convs: DataFrame, segment_size: int) -> DataFrame:
    """Add each turn's segment ``depth``. Long conversations use a range-partitioned running count.

    A sentinel row after each long conversation resets the count and guarantees a final segment.
    """
    turns = df.filter("turn IS NOT NULL").join(long_convs, "conv_id", "left_semi")
    deltas = union_all(
        [
            turns.selectExpr("*", "1L step"),
            long_convs.selectExpr("conv_id", "-n_turns step"),
        ]
    )
    order_by = [col("conv_id"), asc_nulls_last("turn")]
    running_counts = with_running_totals(deltas, order_by, {"through": col("step")})
    depth_expr = f"(through - step) DIV {segment_size} * {segment_size} AS depth"
    short_conv_turns = df.join(long_convs, "conv_id", "left_anti").selectExpr(
        "*", "0L AS depth"
    )
    return short_conv_turns.union(
        running_counts.selectExpr("conv_id", "turn", depth_expr)
    )


def _aggregate_segments(df: DataFrame) -> DataFrame:
    segments = df.groupBy(*SEGMENT_KEY).agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    ids_expr = "unhex(array_join(transform(turns.id, id -> hex(id)), '')) AS ids"
    return segments.selectExpr(*SEGMENT_KEY, ids_expr, "turns.n_words AS words")


def _cumulative_digests(segments: DataFrame) -> DataFrame:
    """Compute a running digest per conversation. Only segment digests go through the window."""
    digest = sha2(concat(col("depth").cast("string").cast("binary"), "ids"), 256)
    window = Window.partitionBy("conv_id").orderBy("depth")
    halves = (
        bit_xor(xxhash64(lit(k), "digest")).over(cumulative_frame(window))
        for k in (0, 1)
    )
    running_digest = unhex(
        concat(*(lpad(F.hex(half), TURN_BYTES, "0") for half in halves))
    )
    df = segments.select(*SEGMENT_KEY, digest.alias("digest")).withColumn(
        "through", running_digest
    )
    return df.select(
        *SEGMENT_KEY,
        lag("through").over(window).alias("context"),
        when(lead("depth").over(window).isNotNull(), col("through")).alias("onward"),
    )
