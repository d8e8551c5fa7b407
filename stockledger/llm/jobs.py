"""Corpus job entry points. Each takes a SparkSession and the directory of the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, sha2, size, sort_array

from stockledger.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    hard_negatives,
    html_content,
    jaccard_join,
    languages,
    line_templates,
    prefix_trie,
    quality_ranking,
    quality_rules,
    repeats,
    toxicity,
)
from stockledger.llm.corpus import in_fold, read_table, split_words

# Minimum scores to classify a document as good or toxic. Both favour keeping borderline documents.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# Every Nth embedding is used as an anchor for training triples.
ANCHOR_INTERVAL = 50


def compute_token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents")
    return byte_pairs.encode_and_verify(docs, byte_pairs.BytePairCodec.load()).drop(
        "token_ids"
    )


def measure_benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    contamination = decontamination.measure_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def evaluate_document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute document quality metrics and check them against language and source thresholds."""
    return quality_rules.evaluate_quality(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("reasons", ",").alias("reasons"),
    )


def remove_corpus_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return line_templates.remove_boilerplate(read_table(spark, corpus_dir, "documents"))


def cluster_corpus_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at 90% Jaccard similarity of three-word shingles, keyed by minimum id."""
    similarity = jaccard_join.SimilarityConfig(shingle_words=3, percent=90)
    docs = read_table(spark, corpus_dir, "documents")
    clusters = jaccard_join.similarity_classes(docs, similarity)
    return clusters.select("doc_id", "n_shingles", "component_id", "copy_of")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score document quality with a ranker trained on preferences from 80% of the labels.

    ``kept`` excludes the lowest-ranked documents, matching the fraction labelled poor in training.
    """
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, 5)
    labels = _read_labels(spark, corpus_dir, "quality").filter(~held_out)
    ranker = quality_ranking.fit_ranker(
        docs, quality_ranking.preferences_from_labels(labels)
    )
    [low_quality_fraction] = labels.agg(avg((col("label") == 0).cast("int"))).first()
    scored = quality_ranking.score_quality(docs, ranker)
    return quality_ranking.apply_quantile_cutoff(
        scored, low_quality_fraction or 0
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "strength",
        "kept",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score document toxicity with a lexicon trained on two thirds of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, 3)
    lexicon = toxicity.learn_lexicon(
        docs, _read_labels(spark, corpus_dir, "toxic").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("terms").alias("n_terms"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's primary language and span count, training on 80% of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, 5)
    model = languages.train_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text using weights trained on pages with article markup."""
    pages = read_table(spark, corpus_dir, "pages")
    weights = html_content.learn_weights(html_content.label_by_markup(pages))
    return html_content.extract_main_text(pages, weights)


def compute_chat_digests(
    spark: SparkSession, corpus_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any ``extra_turns``, and return a round-trip audit."""
    turns = read_table(spark, corpus_dir, "conversations")
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns)
    return chat_format.audit_formatted_chats(chat_format.format_chats(turns))


def mine_training_triples(
    spark: SparkSession, corpus_dir: str, embeddings: DataFrame | None = None
) -> DataFrame:
    """Mine hard negatives for every 50th vector in ``embeddings`` (default: the corpus table)."""
    if embeddings is None:
        embeddings = read_table(spark, corpus_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % ANCHOR_INTERVAL == 0
    )


def find_shared_chat_prefixes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a trie of the conversations' first turns, with the words saved per shared prefix."""
    return prefix_trie.build_trie(read_table(spark, corpus_dir, "conversations"))


def compute_substring_dedup_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word span, and hash the rest."""
    deduped = repeats.remove_repeats(read_table(spark, corpus_dir, "documents"))
    remaining_text = array_join(split_words(col("text")), " ")
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_text, 256).alias("kept_sha256"),
        size("repeats").alias("n_repeats"),
    )


def _read_labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
