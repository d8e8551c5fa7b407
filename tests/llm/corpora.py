"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockledger.frames import create_small_dataframe
from stockledger.llm.corpus import SCHEMAS

# Column names that the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    "doc text_hash score kept limits reasons n_words tokens token term row position line leaf "
    "dropped place label shingles spans part mapped_text token_ids".split()
) + ["odd.name", "with space"]


def documents(
    spark: SparkSession, rows, lang: str = "en", source: str = "web"
) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or (doc_id, text[, lang, source])."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, *metadata = row if isinstance(row, tuple) else (index, row)
        records.append((doc_id, text, *(metadata or (lang, source)), len(text or "")))
    return create_small_dataframe(spark, records, SCHEMAS["documents"]).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CLASHING_COLUMNS))


def generate_text(
    seed, n_words: int, syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo"
) -> str:
    """Generate random words of two to four syllables, so texts do not share a passage by chance."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to a text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            generate_text(rng.random(), 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    records = collect_records(df)
    records_by_id = {record[key]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def read_sample_table(folder: Path, name: str) -> list[dict]:
    return pyarrow.parquet.read_table(folder / f"{name}.parquet").to_pylist()
