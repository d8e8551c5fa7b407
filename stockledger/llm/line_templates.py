"""Remove boilerplate lines, including those with variable fields, using a template tree.

The tree is the fixed-depth parse tree used by log parsers (He et al., "Drain", 2017): a line is
routed by its token count and then by its first few tokens, with tokens that contain a digit sharing
a wildcard branch. The lines in a leaf then form templates such as ``Posted by <*> on <*>``.

A log parser merges a leaf's lines sequentially, which requires the whole leaf in one task and is
order-dependent. This module uses document frequencies ("votes") instead: a token is constant if
about as many documents have it at that position as have the rest of the line, and variable if far
fewer do. Lines left with a rare template are then merged into the leaf's most common template, if
they are similar enough. This needs only aggregations and joins, so a leaf may hold any fraction of
the corpus, and the result is independent of partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockledger.frames import union_all
from stockledger.llm.corpus import (
    broadcast_if_small,
    let,
    split_words,
    store,
    text_hash,
)
from stockledger.operators.matching import skew_safe_join
from stockledger.sources.scratch import materialize_result

WILDCARD = "<*>"
PASSAGE_DOCS = 2
# Leaves with at most this many lines are counted in one row. Affects performance, not results.
SMALL_LEAF = 32

DocumentFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TemplateTree:
    """Settings for extracting line templates and classifying them as boilerplate.

    The fewer texts share a template, the more of it must be constant. With ``min_docs`` distinct
    texts, the required fraction is ``similarity`` of the words after the ``leading_tokens``. Tokens
    containing a digit may all vary, provided a third of the line is constant, so numeric rows match
    only their exact duplicates. A line longer than ``short_tokens`` is not shared by chance, so two
    texts are enough for it to count as recurring, provided a ``passage_similarity`` fraction of all
    its tokens is constant.

    Duplicate texts count once. With ``keep_first``, the text with the lowest id keeps its lines, so
    a cluster of near-duplicates is not removed entirely.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_docs: int = 5
    keep_first: bool = True
    short_tokens: int = 50
    passage_similarity: float = 0.9


def remove_boilerplate(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_dropped`` for each input row.

    Texts and lines are never truncated. The remaining lines keep their order and spacing, and blank
    lines are always preserved. A null text stays null and has no lines. Rows with identical texts
    get identical results regardless of their ids, which may be null or duplicated. Other columns
    are not read, and empty input produces empty output.
    """
    return _with_cleaned_text(docs.select("doc_id", "text"), tree).select(
        "doc.doc_id",
        "text",
        coalesce(array_size(split("doc.text", "\n")), lit(0))
        .cast("long")
        .alias("n_lines"),
        "n_dropped",
    )


def clean_documents(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    screen: DocumentFilter | None = None,
    is_ruined: Callable[[Column], Column] = lambda text: ~text.rlike(r"\S"),
) -> DataFrame:
    """Remove boilerplate from ``text``, preserving all other columns.

    A row that lost lines is dropped if its remaining text satisfies ``is_ruined`` (default: blank).

    ``screen`` receives the ``doc_id`` and ``text`` of rows whose recurring lines add up to a
    passage. It returns the distinct ``text_hash`` of texts that should not be chosen to keep the
    passage, because they may be filtered out later. Texts it flags as ``is_copy`` are dropped
    entirely here, so no fragment of them remains.
    """
    should_drop = when(col("n_dropped") > 0, is_ruined(col("text"))).otherwise(False)
    cleaned_doc = col("doc").withField("text", col("text")).alias("doc")
    return (
        _with_cleaned_text(docs, tree, screen)
        .filter(~should_drop)
        .select(cleaned_doc)
        .select("doc.*")
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each boilerplate ``template`` and its ``n_texts``, for inspection."""
    occurrences, templates = _parse_templates(docs, tree)
    template_lookup = templates.select("template_key", "template").distinct()
    recurring = _filter_recurring(occurrences).join(template_lookup, "template_key")
    return recurring.groupBy("template").agg(F.max("n_texts").alias("n_texts"))


def _with_cleaned_text(
    docs: DataFrame, tree: TemplateTree, screen: DocumentFilter | None = None
) -> DataFrame:
    """Return each row as a ``doc`` struct, along with its cleaned ``text`` and ``n_dropped``."""

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws(
            "\n", transform(remaining_indices, lambda line_no: lines[line_no])
        )

    lines_to_drop = materialize_result(
        docs.sparkSession,
        "dropped-lines",
        lambda: _find_lines_to_drop(docs, tree, screen),
    )
    hashed_docs = docs.select(text_hash().alias("text_hash"), struct("*").alias("doc"))
    cleaned_text = when(
        isnotnull("dropped"), let(split("doc.text", "\n"), concat_remaining_lines)
    )
    # The right side grows with the corpus, so never broadcast it. A hash join avoids sorting texts.
    joined = skew_safe_join(
        hashed_docs, lines_to_drop.hint("shuffle_hash"), ["text_hash"], "left"
    )
    # Emit the text from a generator so it is evaluated once, however many filters reference it.
    return joined.filter("is_copy IS NOT TRUE").select(
        "doc",
        explode(array(coalesce(cleaned_text, "doc.text"))).alias("text"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _find_lines_to_drop(
    docs: DataFrame, tree: TemplateTree, screen: DocumentFilter | None
) -> DataFrame:
    """Return each affected ``text_hash`` with its ``is_copy`` flag or ``dropped`` line numbers."""
    occurrences, _ = _parse_templates(docs, tree)
    duplicate_dfs = []
    if screen is not None:
        flagged_texts = materialize_result(
            docs.sparkSession,
            "screened",
            lambda: screen(_find_docs_with_recurring_passages(docs, occurrences, tree)),
        )
        occurrences = skew_safe_join(
            occurrences.drop("is_copy"), flagged_texts, ["text_hash"], "left"
        )
        duplicate_dfs.append(flagged_texts.filter("is_copy"))
    lines_to_drop = skew_safe_join(
        occurrences, _filter_recurring(occurrences), ["template_key"]
    )
    if tree.keep_first:
        lines_to_drop = lines_to_drop.filter("text_hash <> first_text")
    by_text = lines_to_drop.filter("is_copy IS NOT TRUE").groupBy(
        "text_hash", "is_copy"
    )
    return union_all(
        [by_text.agg(collect_set("line_no").alias("dropped")), *duplicate_dfs]
    )


def _find_docs_with_recurring_passages(
    docs: DataFrame, occurrences: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Materialize the rows whose recurring lines total more than ``short_tokens`` tokens."""
    recurring = skew_safe_join(
        occurrences, _filter_recurring(occurrences), ["template_key"]
    )
    lines = recurring.select("text_hash", "line_no", "n_tokens").distinct()
    token_totals = lines.groupBy("text_hash").agg(F.sum("n_tokens").alias("n_tokens"))
    matching_hashes = store(
        token_totals.filter(_is_long(tree)).select("text_hash"), "passage-holders"
    )
    texts = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    matching_docs = texts.join(
        broadcast_if_small(matching_hashes), "text_hash", "left_semi"
    )
    return store(matching_docs.drop("text_hash"), "passage-texts")


def _is_long(tree: TemplateTree) -> Column:
    return col("n_tokens") > tree.short_tokens


def _filter_recurring(occurrences: DataFrame) -> DataFrame:
    """Return the templates that occur in enough texts.

    ``first_text`` prefers texts not flagged by the screen, then those not marked as duplicates.
    """
    texts = occurrences.drop("line_no").distinct()
    first_text = min_by(
        "text_hash", struct("is_copy", isnull("doc_id"), "doc_id", "text_hash")
    )
    template_counts = texts.groupBy("template_key", "n_needed").agg(
        count("*").alias("n_texts"), first_text.alias("first_text")
    )
    return template_counts.filter("n_texts >= n_needed").drop("n_needed")


def _parse_templates(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the ``template_key`` for each line of each distinct text, and the templates.

    A leaf with too few texts cannot contain a recurring template, so only the hashes of its lines
    are shuffled. All lines in a leaf have the same length, and so the same minimum text count.
    """
    lines = _route_lines(docs, tree)
    leaf_counts = lines.groupBy("leaf", "n_tokens").agg(
        count_distinct("text_hash").alias("n_texts")
    )
    min_texts = when(_is_long(tree), min(PASSAGE_DOCS, tree.min_docs)).otherwise(
        tree.min_docs
    )
    frequent_leaves = store(
        leaf_counts.filter(col("n_texts") >= min_texts).select("leaf"), "busy-leaves"
    )
    line = concat_ws(" ", "tokens").alias("line")
    candidates = store(
        lines.join(broadcast_if_small(frequent_leaves), "leaf", "left_semi")
        .groupBy("text_hash", "line_no", "leaf", "n_tokens", line)
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("line_key", xxhash64("line")),
        "candidate-lines",
    )
    initial_templates = store(
        _extract_templates(_count_token_votes(candidates), tree), "voted-templates"
    )
    template_key = xxhash64("n_needed", "template")
    templates = _merge_rare_templates(initial_templates, tree).withColumn(
        "template_key", template_key
    )
    occurrences = skew_safe_join(
        candidates.select("doc_id", "text_hash", "line_no", "n_tokens", "line_key"),
        templates.select("line_key", "template_key", "n_needed"),
        ["line_key"],
    )
    materialized = store(occurrences.drop("line_key"), "template-lines")
    return materialized.withColumn("is_copy", lit(None).cast("boolean")), templates


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def _route_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank line with its ``tokens`` and ``leaf``, the hash of its tree path."""

    def assign_leaf(tokens: Column) -> Column:
        branches = transform(
            F.slice(tokens, 1, tree.leading_tokens),
            lambda token: when(_has_digit(token), WILDCARD).otherwise(token),
        )
        return struct(
            tokens.alias("tokens"), xxhash64(size(tokens), branches).alias("leaf")
        )

    return (
        docs.select("doc_id", text_hash().alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .select("*", inline(transform(array(split_words(col("line"))), assign_leaf)))
        .filter("size(tokens) > 0")
        .withColumn("n_tokens", size("tokens"))
        .drop("line")
    )


def _count_token_votes(candidates: DataFrame) -> DataFrame:
    """Return each distinct line's ``cells``: its ordered tokens with their votes in the leaf."""

    def count_variants(lines: DataFrame) -> DataFrame:
        n_texts = count_distinct("text_hash").alias("n_texts")
        return lines.groupBy("line_key", "leaf", "line").agg(n_texts)

    large_leaf_counts = (
        candidates.groupBy("leaf").count().filter(col("count") > SMALL_LEAF)
    )
    large_leaves = broadcast_if_small(
        store(large_leaf_counts.select("leaf"), "crowded-leaves")
    )
    small_leaf_df = candidates.join(large_leaves, "leaf", "left_anti").repartition(
        "leaf"
    )
    large_leaf_df = candidates.join(large_leaves, "leaf", "left_semi")
    return _count_token_votes_by_leaf(count_variants(small_leaf_df)).unionByName(
        _votes_by_token(count_variants(large_leaf_df))
    )


def _count_token_votes_by_leaf(variants: DataFrame) -> DataFrame:
    """Count votes by collecting each leaf into one row, which avoids shuffling individual tokens."""

    def build_cell(token: Column, position: Column) -> Column:
        def add_votes(acc: Column, other: Column) -> Column:
            return acc + when(
                other["tokens"][position] == token, other["n_texts"]
            ).otherwise(0)

        votes = aggregate("members", lit(0).cast("long"), add_votes)
        return struct(
            position.alias("position"), token.alias("token"), votes.alias("votes")
        )

    def attach_votes(line: Column) -> Column:
        passthrough_fields = (
            line[name].alias(name) for name in ("line_key", "n_texts")
        )
        return struct(
            *passthrough_fields, transform(line["tokens"], build_cell).alias("cells")
        )

    member = struct("line_key", "n_texts", split("line", " ").alias("tokens"))
    leaves = variants.groupBy("leaf").agg(collect_list(member).alias("members"))
    return leaves.select("leaf", inline(transform("members", attach_votes)))


def _votes_by_token(variants: DataFrame) -> DataFrame:
    """Count votes with aggregations and joins, distributing a leaf of any size across tasks.

    A large leaf consists mostly of variants of one line, so its most common line is the baseline
    and starts with all the votes. Other lines emit only the tokens that differ from the baseline,
    moving their votes from the baseline token to their own.
    """
    most_common_line = F.max(struct("n_texts", "line"))["line"].alias("base")
    baselines = variants.groupBy("leaf").agg(
        most_common_line, F.sum("n_texts").alias("n_all")
    )
    line_cols = ["line_key", "leaf", "n_texts"]
    token_diffs = store(
        skew_safe_join(variants, baselines, ["leaf"])
        .withColumns({"token": split("line", " "), "usual": split("base", " ")})
        .selectExpr(
            *line_cols,
            "n_all",
            "line = base AS is_base",
            "arrays_zip(token, usual) AS pairs",
        )
        .selectExpr(
            *line_cols, "n_all", "is_base", "posexplode(pairs) AS (position, pair)"
        )
        .filter("is_base OR pair.token <> pair.usual"),
        "differing-tokens",
    )
    stack_args = (
        "pair.token, if(is_base, n_all, n_texts), pair.usual, if(is_base, 0, -n_texts)"
    )
    vote_deltas = token_diffs.selectExpr(
        "leaf", "position", f"stack(2, {stack_args}) AS (token, votes)"
    )
    cell_key = ["leaf", "position", "token"]
    votes = vote_deltas.groupBy(*cell_key).agg(F.sum("votes").alias("votes"))
    line_votes = (
        skew_safe_join(
            token_diffs.withColumn("token", col("pair.token")), votes, cell_key
        )
        .groupBy(*line_cols)
        .agg(collect_list(struct("position", "is_base", "token", "votes")).alias("own"))
    )
    baseline_votes = line_votes.filter("own[0].is_base").selectExpr(
        "leaf", "own AS usual"
    )

    def deduplicate_positions(sorted_cells: Column) -> Column:
        first_per_position = F.filter(
            sorted_cells,
            lambda c, i: ~c.position.eqNullSafe(get(sorted_cells, i - 1).position),
        )
        return transform(first_per_position, lambda c: c.dropFields("is_base"))

    cells = let(sort_array(concat("own", "usual")), deduplicate_positions)
    return skew_safe_join(line_votes, baseline_votes, ["leaf"]).select(
        *line_cols, cells.alias("cells")
    )


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Extract a ``template`` for each distinct line that is similar enough to others in its leaf.

    A long line is checked against two rules, boilerplate and passage, each requiring its own
    ``n_needed`` texts and ``n_constant`` tokens. The line's support is the lowest vote count among
    its top ``n_constant`` tokens. Tokens with at most half that count become variable fields.
    """

    def add_token_weight(acc: Column, cell: Column) -> Column:
        weight = when(cell["position"] < tree.leading_tokens, 1.0).otherwise(
            tree.similarity
        )
        return acc + when(_has_digit(cell["token"]), 0.0).otherwise(weight)

    def build_rule(n_needed: int, min_constant: Column) -> Column:
        n_constant = ceil(F.round(min_constant, 6)).cast("int")
        return struct(lit(n_needed).alias("n_needed"), n_constant.alias("n_constant"))

    def build_template(support: Column) -> Column:
        fields = transform(
            "cells",
            lambda c: when(2 * c["votes"] > support, c["token"]).otherwise(WILDCARD),
        )
        return concat_ws(" ", fields)

    n_tokens = size("cells")
    boilerplate_rule = build_rule(
        tree.min_docs,
        greatest(aggregate("cells", lit(0.0), add_token_weight), n_tokens / 3),
    )
    passage_rule = build_rule(PASSAGE_DOCS, n_tokens * tree.passage_similarity)
    may_be_passage = (n_tokens > tree.short_tokens) & lit(PASSAGE_DOCS < tree.min_docs)
    rules = when(may_be_passage, array(boilerplate_rule, passage_rule)).otherwise(
        array(boilerplate_rule)
    )
    support = element_at(sort_array("cells.votes", asc=False), col("n_constant"))
    supported_lines = lines.select("*", inline(rules)).filter(
        support >= col("n_needed")
    )
    return supported_lines.withColumn("template", let(support, build_template)).drop(
        "cells"
    )


def _merge_rare_templates(templates: DataFrame, tree: TemplateTree) -> DataFrame:
    """Replace a rare template with the most common one for its leaf and rule, if they are similar.

    A field that almost always has the same value is classified as constant, leaving the few lines
    with another value or a typo unmatched. Each is compared with only one template. A passage can
    be the merge target however rare it is, since one merged line can make it recurring.
    """
    group_cols = ["leaf", "n_needed"]
    template_counts = templates.groupBy(*group_cols, "template").agg(
        F.sum("n_texts").alias("n_uses")
    )
    is_common = col("n_uses") >= tree.min_docs
    eligible = template_counts.filter(is_common | (col("n_needed") < tree.min_docs))
    merge_targets = eligible.groupBy(*group_cols).agg(
        F.max(struct("n_uses", "template"))["template"].alias("leader")
    )
    token_matches = zip_with(
        split("template", " "),
        split("leader", " "),
        lambda token, target_token: (token == target_token) & (token != WILDCARD),
    )
    is_similar = array_size(array_remove(token_matches, False)) >= col("n_constant")
    merged = when(isnull("n_uses") & is_similar, col("leader")).otherwise(
        col("template")
    )
    with_counts = skew_safe_join(
        templates, template_counts.filter(is_common), [*group_cols, "template"], "left"
    )
    return skew_safe_join(with_counts, merge_targets, group_cols).select(
        "line_key", "n_needed", merged.alias("template")
    )
