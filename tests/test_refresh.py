"""Test incremental refresh: overlap windows, bookmarks and atomicity on failure."""

from datetime import date

import pytest
from pyspark.sql.functions import trunc
from stockledger.quality import constraints
from stockledger.quality.constraints import DataQualityError
from stockledger.sources.feeds import ADJUSTMENTS, DAMAGE, PRODUCTS, SALES, STORES
from stockledger.sources.folder import FolderSource
from stockledger.sources.warehouse import Warehouse
from tests.support import Shop, at, june_date, rows

FIRST_RUN, SECOND_RUN = at(40, 23), at(45, 23)
CUTOFF_DAY = 10


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("source"))
    shop.store("S", "Old", removed_at=at(42)).store("S", "New", entered_at=at(42))
    shop.sale(20, "S", "P-A", 1, doc="twin").sale(20, "S", "P-A", 1, doc="twin")
    shop.sale(
        CUTOFF_DAY,
        "S",
        "P-A",
        1,
        doc="late",
        entered_at=at(42),
        txn_date=at(CUTOFF_DAY, 0),
    )
    shop.sale(CUTOFF_DAY - 1, "S", "P-A", 1, doc="too late", entered_at=at(42))
    shop.sale(CUTOFF_DAY - 1, "S", "P-A", None, doc="faulty but old", entered_at=at(42))
    shop.sale(CUTOFF_DAY - 1, "S", "P-A", 1, doc="deleted too late", removed_at=at(42))
    shop.sale(21, "S", "P-A", 1, doc="edited", removed_at=at(42))
    shop.sale(21, "S", "P-A", 2, doc="edited", entered_at=at(42))
    shop.sale(-40, "S", "P-A", 1, doc="april")
    shop.damage(35, "S", "P-A", 1, removed_at=at(42))
    shop.sale(50, "S", "P-A", None, removed_at=at(51))
    shop.store("S", "Again", entered_at=at(52))
    return FolderSource(spark, shop.write())


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


def test_constraint_violations_raise_data_quality_error(source):
    constraints.require_no_violations(source.at(FIRST_RUN))
    with pytest.raises(
        DataQualityError, match="store.store_code breaks primary_key in 2 rows"
    ):
        constraints.require_no_violations(source)
    with pytest.raises(DataQualityError, match="^store "):
        constraints.require_master_integrity(constraints.unchecked_masters(source))


def test_incremental_read_prunes_partitions_before_cutoff_month(source, tmp_path):
    sales_df = (
        source.with_history()
        .rows(SALES)
        .withColumn("business_month", trunc("invoice_dt", "month"))
    )
    sales_df.write.partitionBy("business_month").parquet(f"{tmp_path}/erp_sale.parquet")
    incremental_df = FolderSource(source.spark, str(tmp_path)).rows_since(
        SALES, june_date(CUTOFF_DAY)
    )
    assert rows(incremental_df.drop("business_month")) == rows(
        source.rows_since(SALES, june_date(CUTOFF_DAY))
    )
    assert (
        "PartitionFilters: [isnotnull(business_month"
        in incremental_df._jdf.queryExecution().toString()
    )
