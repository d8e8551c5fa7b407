"""Convert a raw corpus into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output documents, and the directory of the
corpus tables. Its output is materialized to shared storage and read back by the next stage, so an
executor failure recomputes at most part of one stage.

The first stage filters out null and empty texts. Later stages pass any they receive through
unchanged. Long texts are not truncated, the third stage removes duplicate rows, and empty input
produces empty output. All stages but the last preserve their input columns, regardless of name, and
keep ``n_chars`` consistent with the text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from stockledger.llm import (
    byte_pairs,
    decontamination,
    jaccard_join,
    line_templates,
    quality_rules,
)
from stockledger.llm.corpus import read_table, store_result
from stockledger.session import build_session
from stockledger.sources.scratch import scratch_space


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality thresholds for their language and source."""
    return quality_rules.filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines with a recurring template, then drop documents that fail the base quality rule.

    A shared passage is retained in only one text, which must also pass the later stages. Texts that
    overlap the benchmark are therefore ineligible to retain it. Near-duplicate texts are dropped
    early, in this stage: once a passage is removed from either a duplicate or its original, the
    next stage would no longer match them.
    """

    def find_ineligible_texts(candidates: DataFrame) -> DataFrame:
        benchmark = read_table(spark, sf_dir, "benchmark")
        contaminated = decontamination.measure_contamination(
            candidates, benchmark
        ).filter("n_hit > 0")
        near_duplicates = jaccard_join.near_copy_texts(docs).selectExpr(
            "text_hash", "true AS is_copy"
        )
        ineligible = near_duplicates.union(
            contaminated.selectExpr("text_hash", "false")
        )
        return ineligible.groupBy("text_hash").agg(F.max("is_copy").alias("is_copy"))

    cleaned = line_templates.clean_documents(
        docs, screen=find_ineligible_texts, is_ruined=quality_rules.fails_base_rule
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a digest of the decoded text for round-trip checks."""
    codec = byte_pairs.BytePairCodec.load()
    return byte_pairs.encode_and_verify(docs, codec, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory.

    A stage's output and intermediate tables are deleted once the next stage's output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return store_result(
            spark, name, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
