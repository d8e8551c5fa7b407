"""Shared input loaders for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators.ledger import stock_ledger
from stockledger.sources.extract import Tables, load_tables
from stockledger.sources.folder import FolderSource
from stockledger.sources.scratch import new_scratch_path
from stockledger.sources.warehouse import Warehouse


def load_source_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Load the current rows of all ten tables from a source directory."""
    return load_tables(FolderSource(spark, source_dir))


def load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the full stock ledger from a source directory."""
    return stock_ledger(load_source_tables(spark, source_dir))


def open_warehouse(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """Open the warehouse at ``warehouse_dir``, defaulting to an empty one in scratch space."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))
