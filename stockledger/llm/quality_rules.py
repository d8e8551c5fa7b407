"""Quality rules with adaptive thresholds per language and source. Uses only DataFrame functions.

A fixed cutoff that suits English prose rejects German for its long words and a programming forum
for its symbols. Instead, each signal is summarised per language and source in a quantile sketch,
thresholds are derived from the sketches, and a join applies them to the documents.

The sketch is a histogram with logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge
by adding counts, so they are pre-aggregated before the shuffle even for a hot source, they can be
combined across days or sources, and the result is independent of partitioning.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    create_map,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stockledger.llm.corpus import let, or_empty, split_words, store, drop_rejected
from stockledger.operators.matching import skew_safe_join

GROUP_KEY = ("lang", "source")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Hard limits that apply to every source.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maximum relative error of a quantile estimated from a sketch.
RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below this count as zero and go into the null bucket.
_MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A ratio that flags a text when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a lower bound on the interquartile range. Most texts have no symbols or
    repeated lines at all, and a single occurrence should not make a text an outlier.
    """

    name: str
    formula: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.9, two_sided=True),
    Signal("symbols_per_word", "try_divide(n_symbols, n_words)", 0.05),
    Signal("repeated_line_share", "try_divide(n_dup_lines, n_lines)", 0.18),
    Signal("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.09),
)


@dataclass(frozen=True)
class TukeyFences:
    """Thresholds set ``reach`` interquartile ranges beyond the quartiles (Tukey's outer fences).

    A source with fewer than ``min_docs`` documents in a language falls back to that language's
    merged sketch. A language with too few documents falls back to the corpus-wide sketch.
    """

    reach: float = 3.0
    min_docs: int = 50


def evaluate_quality(docs: DataFrame, fences: TukeyFences = TukeyFences()) -> DataFrame:
    """Return ``doc_id``, the :func:`compute_text_stats` counts, ``reasons`` and ``kept`` per row.

    A null or empty text has no words and fails the base rule. A null language or source forms its
    own group. Duplicate rows are each counted and get the same result. Other columns are not read,
    and empty input produces empty output.
    """
    text_stats = store(compute_text_stats(docs, ["doc_id"]), "text-measures")
    return apply_thresholds(
        text_stats, compute_thresholds(build_sketches(text_stats), fences)
    ).drop(*GROUP_KEY)


def filter_by_quality(
    docs: DataFrame, fences: TukeyFences = TukeyFences()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, keeping all columns regardless of name.

    Text statistics are computed once, and only that narrow table is materialized. Rejected rows are
    then removed by their id and the hash of their text and group.
    """
    content_hash = xxhash64(
        or_empty("text"), *(isnull(name) for name in GROUP_KEY), *GROUP_KEY
    )
    text_stats = store(
        compute_text_stats(docs, ["doc_id", content_hash.alias("text_hash")]),
        "text-measures",
    )
    evaluated = apply_thresholds(
        text_stats, compute_thresholds(build_sketches(text_stats), fences)
    )
    return drop_rejected(docs, evaluated.filter("NOT kept"), content_hash)


def fails_base_rule(text: Column) -> Column:
    """Check whether a text has under 20 words, or over 30% of its words in repeated n-grams."""
    return let(
        split_words(text),
        lambda words: _fails_base_rule(size(words), _count_repeated_words(words)),
    )


def _fails_base_rule(n_words: Column, n_repeated: Column) -> Column:
    is_repetitive = 100 * n_repeated.cast("long") > MAX_REPEAT_PERCENT * n_words.cast(
        "long"
    )
    return (n_words < MIN_WORDS) | is_repetitive


def compute_text_stats(
    docs: DataFrame, passthrough_cols: Sequence[str | Column]
) -> DataFrame:
    """Return ``passthrough_cols``, ``lang``, ``source`` and these counts over each full text:

    - ``n_words``, the words split on ASCII whitespace, and ``word_chars``, their code points;
    - ``n_symbols``, the occurrences of characters in :data:`SYMBOLS`;
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by any 8-gram that occurs more than once.

    ``base_failed`` flags texts with under 20 words or over 30% repeated words.
    """
    text = or_empty("text")
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        non_blank_lines = parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": size(non_blank_lines)
            - size(array_distinct(non_blank_lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(non_blank_lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    # Emit the counts from a generator so they are evaluated once, however many filters use them.
    parts = struct(split_words(text).alias("words"), lines.alias("lines"))
    text_stats = docs.select(
        *passthrough_cols, *GROUP_KEY, inline(transform(array(parts), compute_counts))
    )
    return text_stats.withColumn(
        "base_failed", _fails_base_rule(col("n_words"), col("n_repeat_words"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return ngram["window"].eqNullSafe(prev_text) | ngram["window"].eqNullSafe(
                next_text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return struct(ngram_text.alias("window"), start.alias("start"))

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    n_covered = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(
        (size(words) > REPEAT_WINDOW) & _may_have_repeats(words), n_covered
    ).otherwise(0)


def _may_have_repeats(words: Column) -> Column:
    """Check whether any two n-grams share a checksum. This pre-check lets most texts skip the sort.

    Single-word checksums are combined into 2-gram, 4-gram and then 8-gram checksums.
    """

    def make_combiner(width: int) -> Callable[[Column], Column]:
        return lambda hashes: transform(
            hashes,
            lambda left, i: left.bitwiseXOR(
                shiftleft(get(hashes, i + width), 4 * width)
            ),
        )

    word_checksums = transform(words, lambda word: crc32(word.cast("binary")))
    ngram_checksums = reduce(let, map(make_combiner, (1, 2, 4)), word_checksums)
    # N-grams that would run past the end are null, which adds one distinct value.
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    return size(array_distinct(ngram_checksums)) <= n_ngrams


def build_sketches(text_stats: DataFrame) -> DataFrame:
    """Build quantile sketches as ``n_docs`` per ``lang``, ``source``, ``signal`` and ``bucket``.

    Texts that fail the base rule are excluded so they do not widen the thresholds. To merge
    sketches from several corpora, union their rows.
    """
    stack_args = ", ".join(f"'{signal.name}', {signal.formula}" for signal in SIGNALS)
    bucket_expr = f"if(value < {_MIN_SKETCH_VALUE}, NULL, ceil(ln(value) / {math.log(_BUCKET_GROWTH_FACTOR)}D)) AS bucket"
    return (
        text_stats.filter("NOT base_failed")
        .selectExpr(
            *GROUP_KEY, f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
        )
        .groupBy(*GROUP_KEY, "signal", expr(bucket_expr))
        .agg(count("*").alias("n_docs"))
    )


def compute_thresholds(
    sketches: DataFrame, fences: TukeyFences = TukeyFences()
) -> DataFrame:
    """Materialize one row per ``lang`` and ``source``, with each signal's bounds in ``limits``."""
    sketches = store(sketches, "quantile-sketches")
    source_stats, language_stats, corpus_stats = (
        compute_quartiles(sketches, group_cols).withColumnRenamed("quartiles", name)
        for name, group_cols in (
            ("own", GROUP_KEY),
            ("language", ["lang"]),
            ("corpus", []),
        )
    )
    all_levels = skew_safe_join(
        skew_safe_join(source_stats, language_stats, ["lang", "signal"]),
        corpus_stats,
        ["signal"],
    )
    quartiles = (
        when(col("own.n_docs") >= fences.min_docs, col("own"))
        .when(col("language.n_docs") >= fences.min_docs, col("language"))
        .otherwise(col("corpus"))
    )
    min_iqr_by_signal = create_map(
        *(lit(x) for s in SIGNALS for x in (s.name, s.least_spread))
    )
    margin = fences.reach * greatest(
        quartiles["third"] - quartiles["first"], min_iqr_by_signal[col("signal")]
    )
    low = quartiles["first"] - margin
    high = quartiles["third"] + margin
    threshold_entry = struct("signal", struct(low.alias("low"), high.alias("high")))
    thresholds = all_levels.groupBy(*GROUP_KEY).agg(
        map_from_entries(collect_list(threshold_entry)).alias("limits")
    )
    return store(thresholds, "quality-limits")


def compute_quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each signal's sketches by ``group_cols`` and estimate the first and third ``quartiles``.

    Each window partition holds one sketch's buckets: under 2,000 rows regardless of corpus size.
    """
    merged = sketches.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("n_docs").alias("n_docs")
    )
    sketch_window = Window.partitionBy(*group_cols, "signal")
    cdf = F.sum("n_docs").over(sketch_window.orderBy("bucket")) / F.sum("n_docs").over(
        sketch_window
    )
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    q1, q3 = (
        F.min(when(col("reached") >= quantile, bucket_value))
        for quantile in (0.25, 0.75)
    )
    summary = struct(
        F.sum("n_docs").alias("n_docs"), q1.alias("first"), q3.alias("third")
    )
    with_cdf = merged.withColumn("reached", cdf)
    return with_cdf.groupBy(*group_cols, "signal").agg(summary.alias("quartiles"))


def apply_thresholds(text_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``reasons``, the signals outside their thresholds, and the ``kept`` flag.

    Spark knows the size of the materialized thresholds and broadcasts them if they are small.
    Groups without thresholds are checked against the base rule only.
    """

    def get_rejection_reason(signal: Signal) -> Column:
        value = expr(signal.formula)
        bounds = col("limits")[signal.name]
        is_outlier = (value > bounds["high"]) | (
            lit(signal.two_sided) & (value < bounds["low"])
        )
        return when(is_outlier, signal.name)

    return (
        skew_safe_join(text_stats, thresholds, GROUP_KEY, "left")
        .withColumn(
            "reasons", array_compact(array(*map(get_rejection_reason, SIGNALS)))
        )
        .withColumn("kept", expr("NOT base_failed AND size(reasons) = 0"))
        .drop("limits")
    )
