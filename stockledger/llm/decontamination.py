"""Benchmark decontamination with a positional inverted index, using only DataFrame functions.

The index is a materialized table of postings, each recording a term's position in a document.
Each task writes the postings of its own documents sorted by term, so building the index needs no
shuffle and frequent terms cause no skew. A phrase matches at position ``p`` if each of its terms
has a posting at ``p`` plus its offset. The posting lists of a phrase's rarest terms are intersected
first, so the long lists of its common terms are only checked for the few remaining candidates.

Terms are 64-bit hashes of words. A false positive requires a hash collision at the exact position
where the rest of a phrase matches, which has a probability of 1 in 2^64 per such position.
"""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    transform,
    translate,
    when,
    xxhash64,
)

from stockledger.llm.corpus import (
    broadcast_if_small,
    or_empty,
    split_words,
    store,
    text_hash,
    drop_rejected,
)
from stockledger.operators.matching import skew_safe_join
from stockledger.sources.scratch import materialize_result

# Together with the space, this covers every non-alphanumeric ASCII character.
SEPARATORS = r"[\p{Punct}\p{Cntrl}]"
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Number of a phrase's rarest terms that must match before its other terms are looked up.
ANCHOR_TERMS = 2
# Matched offsets are tracked in a bitmask that must fit in a bigint.
_MAX_WINDOW_WORDS = 63


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized ``term``, ``row``, ``position`` postings; ``row`` is a document's surrogate key.

    Each document ends with a sentinel row that has a null term and the word count as its position.
    Only the sentinel row carries the ``doc_id`` and ``text_hash``.
    """

    table: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, only_terms_of: DataFrame | None = None) -> Self:
        """Index every word, or only the terms of the given phrases if no others will be queried."""
        words = array_append(split_words(or_empty("text"), SEPARATORS), lit(None))
        tokenized_docs = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            text_hash().alias("text_hash"),
            words.alias("words"),
        )
        word = col("word")
        is_sentinel = isnull("word")
        table = tokenized_docs.select(
            "*", posexplode("words").alias("position", "word")
        ).select(
            when(~is_sentinel, _term_hash(word)).alias("term"),
            "row",
            "position",
            *(
                when(is_sentinel, col(name)).alias(name)
                for name in ("doc_id", "text_hash")
            ),
        )
        if only_terms_of is not None:
            vocabulary = _build_vocabulary(only_terms_of).withColumn(
                "wanted", lit(True)
            )
            flagged_postings = table.join(vocabulary, "term", "left")
            table = flagged_postings.filter("wanted OR term IS NULL").drop("wanted")
        return cls(store(table.sortWithinPartitions("term"), "postings"))

    def postings(self) -> DataFrame:
        return self.table.filter("term IS NOT NULL").select("term", "row", "position")

    def documents(self) -> DataFrame:
        sentinels = self.table.filter("term IS NULL")
        return sentinels.selectExpr(
            "row", "doc_id", "text_hash", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each ``phrase`` by its ``terms`` from :func:`build_benchmark_ngrams`.

        Returns ``phrase``, ``row``, the ``first`` and ``last`` matched positions, and whether the
        match is ``exact``. A positive ``slop`` also allows proximity matches: each term may be up
        to that many words from its expected position relative to the rarest term.
        """
        probes = self._probes(phrases)
        match_keys = ["phrase", "length", "row", "start"]
        slop_expr = f"if(rarity = 1, 0, {int(slop)})"
        drift_expr = f"explode(sequence(-{slop_expr}, {slop_expr})) AS drift"

        anchor_terms = broadcast_if_small(probes.filter(col("rarity") <= ANCHOR_TERMS))
        candidates = store(
            self.postings()
            .join(anchor_terms, "term")
            .selectExpr("*", drift_expr)
            .withColumn("start", expr("position - offset - drift"))
            .groupBy(*match_keys)
            .agg(_count_matched_offsets().alias("found"))
            .filter(f"found = least(length, {ANCHOR_TERMS})")
            .select(*match_keys),
            "phrase-candidates",
        )
        expected_postings = (
            candidates.join(broadcast_if_small(probes).drop("length"), "phrase")
            .selectExpr("*", drift_expr)
            .withColumn("position", expr("start + offset + drift"))
        )
        candidate_docs = broadcast_if_small(
            store(candidates.select("row").distinct(), "suspects")
        )
        return (
            self.postings()
            .join(candidate_docs, "row", "left_semi")
            .join(expected_postings, ["row", "position", "term"])
            .groupBy(*match_keys)
            .agg(
                F.min("position").alias("first"),
                F.max("position").alias("last"),
                _count_matched_offsets().alias("found"),
                count_if(col("drift") == 0).alias("in_place"),
            )
            .filter("found = length")
            .selectExpr("phrase", "row", "first", "last", "in_place = length AS exact")
        )

    def _probes(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and ``rarity`` rank (1 is the rarest).

        Phrases with a term that is missing from the corpus cannot match and are dropped.
        """
        query_postings = self.postings().join(
            _build_vocabulary(phrases), "term", "left_semi"
        )
        term_counts = query_postings.groupBy("term").agg(count("*").alias("frequency"))
        frequencies = broadcast_if_small(store(term_counts, "term-frequencies"))
        distinct_phrases = phrases.select("phrase", "terms").distinct()
        terms = distinct_phrases.selectExpr(
            "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        phrase_window = Window.partitionBy("phrase")
        ranked_terms = terms.join(frequencies, "term").select(
            *terms.columns,
            row_number()
            .over(phrase_window.orderBy("frequency", "offset"))
            .alias("rarity"),
            count("*").over(phrase_window).alias("known"),
        )
        return store(ranked_terms.filter("known = length").drop("known"), "probes")


def _term_hash(word: Column) -> Column:
    """Hash a word, lowercasing only A-Z; ``lower`` is faster but also changes non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(word) == length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(translated))


def _count_matched_offsets() -> Column:
    return expr("bit_count(bit_or(shiftleft(1L, offset)))")


def _build_vocabulary(phrases: DataFrame) -> DataFrame:
    terms = phrases.select(explode("terms").alias("term")).distinct()
    return broadcast_if_small(store(terms, "vocabulary"))


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word n-grams of each ``item_id``, each as a ``phrase`` id and its ``terms``.

    An item shorter than ``ngram_size`` yields one n-gram, and an item without words yields none.
    """
    if not 1 <= ngram_size <= _MAX_WINDOW_WORDS:
        raise ValueError(f"a window has 1 to {_MAX_WINDOW_WORDS} words")
    terms = transform(split_words(or_empty("text"), SEPARATORS), _term_hash)
    ngrams = (
        benchmark.select("item_id", terms.alias("item"))
        .filter("size(item) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, greatest(size(item) - {ngram_size - 1}, 1))) at"
        )
        .select("item_id", F.slice("item", col("at"), ngram_size).alias("terms"))
    )
    return store(
        ngrams.withColumn("phrase", xxhash64("terms")).distinct(), "benchmark-windows"
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return benchmark n-gram matches as ``doc_id``, ``item_id``, word positions and ``exact``."""
    phrases = build_benchmark_ngrams(benchmark, ngram_size)
    index = PositionalIndex.build(docs, only_terms_of=phrases)
    matches = index.search(phrases, slop).join(index.documents(), "row")
    item_matches = skew_safe_join(
        matches, phrases.select("phrase", "item_id"), ["phrase"]
    )
    return item_matches.select("doc_id", "item_id", "first", "last", "exact")


def score_contamination(
    index: PositionalIndex,
    phrases: DataFrame,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Compute how much of each indexed document is covered by exact benchmark n-gram matches.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered), the
    sorted ``item_ids`` matched, and ``contaminated``, which is true if the document has a match
    and at least ``threshold_pct`` percent of its words are covered.
    """
    phrase_items = broadcast_if_small(phrases.select("phrase", "item_id"))
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = col("last") - greatest(
        col("first") - 1, F.max("last").over(preceding_window)
    )
    coverage = (
        index.search(phrases)
        .join(phrase_items, "phrase")
        .withColumn("newly_hit", greatest(added_coverage, lit(0)))
        .groupBy("row")
        .agg(
            F.sum("newly_hit").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    return (
        index.documents()
        .join(coverage, "row", "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
            f"coalesce(100 * n_hit >= {int(threshold_pct)} * n_words, false) AS contaminated",
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Run :func:`score_contamination` on every row of ``docs``, using a temporary index.

    Texts are never truncated, and null or empty texts have zero words. Rows with a duplicate or
    null ``doc_id`` are scored independently. An item with a null id counts toward coverage but is
    not listed, and a duplicate item is listed once. Other columns are not read. Empty ``docs``
    yield no rows, and an empty ``benchmark`` yields no matches.
    """

    def compute_scores() -> DataFrame:
        phrases = build_benchmark_ngrams(benchmark, ngram_size)
        return score_contamination(
            PositionalIndex.build(docs, only_terms_of=phrases), phrases, threshold_pct
        )

    return materialize_result(docs.sparkSession, "contamination", compute_scores)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Filter out contaminated rows, preserving all columns."""
    scores = measure_contamination(docs, benchmark, ngram_size, threshold_pct)
    return drop_rejected(docs, scores.filter("contaminated"))
