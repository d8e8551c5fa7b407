"""Tests that data which grows with the request log is not broadcast through the Spark driver."""

from stockledger.plans.reports.jobs import requested_store_reports
from tests.support import Shop, june_date


def find_broadcast_sides(node):
    children = [node.children().apply(i) for i in range(node.children().size())]
    sides = [node.toString()] if node.nodeName() == "BroadcastExchange" else []
    return sides + [side for child in children for side in find_broadcast_sides(child)]


def test_materialized_requests_are_not_broadcast_even_when_small(spark, tmp_path):
    shop = (
        Shop(tmp_path).store("S", "Shop").product("P").sale(1, "S", "P-A", 1).user("U")
    )
    shop.request("report", "U", as_of_date=june_date(5), store_codes=["S"])
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    reports_df = requested_store_reports(session, shop.write())
    plan = reports_df._jdf.queryExecution().executedPlan().initialPlan()
    broadcast_sides = "".join(find_broadcast_sides(plan))
    assert "request-stores" in plan.toString() and "erp_product" in broadcast_sides
    assert (
        "request-stores" not in broadcast_sides
        and "named-receivers" not in broadcast_sides
    )
