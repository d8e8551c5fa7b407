"""Test entitlements and grant updates."""

from functools import partial

import pytest

from stockledger.access import entitlements, grants, lookups
from stockledger.access.tables import (
    delete_users,
    set_grants,
    set_one_users_grants,
    read_stored_permissions,
    with_stored_grants,
)
from stockledger.frames import create_small_dataframe
from stockledger.operators.reports import Scope
from stockledger.plans.access import jobs
from stockledger.sources.extract import load_tables
from stockledger.sources.folder import FolderSource
from stockledger.sources.warehouse import Warehouse
from tests.support import Shop, at, rows


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("accounts"))
    shop.store("S1", "One").store("S2", "Two").product("P1", "Toys").product("P2")
    shop.user("admin", ["S1"], ["Toys"], admin=True).user("stale", ["S9"], ["Gone"])
    shop.user("free", [None]).user("clerk", ["S1"], ["Toys"]).user(
        "leaver", ["S1"], admin=True
    )
    shop.request("set_stores", "admin", "clerk", store_codes=["S1"], day=33)
    shop.request(
        "set_stores", "admin", "clerk", store_codes=["S2", "S2"], day=33, copies=2
    )
    shop.request("set_stores", "admin", "clerk", store_codes=["S1"], day=32)
    shop.request(
        "set_stores", "admin", "clerk", store_codes=["S1", None, "s1", "s1"], day=34
    )
    shop.request("set_stores", "clerk", "clerk", store_codes=["S9"], day=34)
    shop.request("set_stores", "admin", "nobody", store_codes=["S1"])
    shop.request("set_stores", "admin", "nobody", store_codes=[])
    shop.request("set_categories", "admin", "clerk", store_codes=["S9"])
    shop.request("delete_user", "leaver", "leaver").request(
        "delete_user", "clerk", "admin"
    )
    return FolderSource(spark, shop.write())


def test_stale_store_grants_restrict_access_but_stale_category_grants_do_not(
    spark, source
):
    user_stores = rows(
        jobs.visible_stores(spark, source.folder), "user_id", "store_code"
    )
    assert [pair for pair in user_stores if pair[0] in ("admin", "free", "stale")] == [
        ("admin", "S1"),
        ("free", "S1"),
        ("free", "S2"),
    ]
    assert jobs.visible_products(spark, source.folder, "stale").count() == 2
    assert rows(jobs.visible_products(spark, source.folder, "admin"), "barcode") == [
        ("P1",)
    ]


def test_grant_validation_returns_first_matching_outcome(source):
    validated_df = grants.validate_grant_requests(
        source.requests(), source.users(), load_tables(source)
    )
    assert rows(validated_df, "request_id", "bad_items", "outcome")[2:] == [
        (3, 0, "accepted"),
        (4, 3, "unknown_item"),
        (5, 1, "not_authorized"),
        (6, 0, "unknown_user"),
        (7, 0, "accepted"),
        (8, 0, "accepted"),
    ]


def test_grant_updates_are_incremental_and_idempotent(spark, source, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    requests_df = source.requests()
    users_df = source.users()
    set_grants(warehouse, requests_df, users_df, load_tables(source))
    first_run_permissions = rows(
        read_stored_permissions(delete_users(warehouse, requests_df, users_df))
    )
    rerun_release = set_grants(warehouse, requests_df, users_df, load_tables(source))
    assert rows(read_stored_permissions(rerun_release)) == first_run_permissions
    assert rows(with_stored_grants(users_df, rerun_release).drop("email")) == [
        ("admin", True, ["S1"], ["Toys"]),
        ("clerk", False, ["S2"], []),
        ("free", False, [None], []),
        ("stale", False, ["S9"], ["Gone"]),
    ]


def test_new_user_defaults_to_source_grants_not_unrestricted_access(
    spark, source, tmp_path
):
    initial_users_df = source.users().filter("user_id IN ('admin', 'free')")
    release = delete_users(
        Warehouse(spark, tmp_path), source.requests(), initial_users_df
    )
    updated_users_df = source.users().filter("user_id IN ('admin', 'clerk')")
    user_grants_df = with_stored_grants(updated_users_df, release)
    assert rows(user_grants_df, "user_id", "store_codes") == [
        ("admin", ["S1"]),
        ("clerk", ["S1"]),
    ]


@pytest.mark.parametrize("caller", ["clerk", "nobody", None])
def test_admin_lookups_are_denied_to_non_admins(spark, source, caller):
    with pytest.raises(entitlements.NotAuthorized):
        lookups.list_users(source.users(), caller)
    assert jobs.admin_pick_lists(spark, source.folder, caller).isEmpty()


def test_single_user_update_raises_instead_of_skipping_invalid_request(
    spark, source, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    set_store_grants = partial(
        set_one_users_grants,
        warehouse,
        source.users(),
        load_tables(source),
        grants.STORE_GRANTS,
    )
    with pytest.raises(entitlements.NotAuthorized):
        set_store_grants(caller_id="clerk", user_id="clerk", items=None)
    with pytest.raises(ValueError, match="unknown_item"):
        set_store_grants(caller_id="admin", user_id="clerk", items=["S1", None])
    assert warehouse.current().number == 0
    release = set_store_grants(caller_id="admin", user_id="free", items=["S2"])
    assert ("free", "S2") in rows(release.read(grants.STORE_GRANTS.table))


def test_category_lookups_respect_grants_and_selected_categories(spark):
    category_pairs = [
        ("Toys", "Cars"),
        ("Toys", None),
        ("Home", "Cups"),
        ("Pets", "Toys"),
        (None, "Odd"),
    ]
    products_df = create_small_dataframe(
        spark, category_pairs * 2, "category string, sub_category string"
    )
    scope = Scope(categories=["Toys", "Pets"], allowed_categories=["Toys", "Home"])
    assert lookups.categories_in(products_df, scope).collect() == [("Home",), ("Toys",)]
    assert lookups.sub_categories_in(products_df, scope).collect() == [("Cars",)]
    assert lookups.sub_categories_in(products_df, Scope()).count() == 4


def test_log_replay_preserves_restrictions_after_latest_grantor_is_deleted(
    spark, tmp_path
):
    shop = (
        Shop(tmp_path / "source")
        .store("S1", "One")
        .store("S2", "Two")
        .product("P", "Toys")
    )
    shop.user("a", admin=True).user("b", admin=True).user("u", ["S1"], ["Home"])
    shop.request("set_stores", "b", "u", day=31).request(
        "set_categories", "b", "u", day=31
    )
    shop.request("set_stores", "a", "u", day=32, store_codes=["S2"])
    shop.request("set_categories", "a", "u", day=32, categories=["Toys"])
    source = FolderSource(spark, shop.request("delete_user", "b", "a", day=33).write())
    warehouse = Warehouse(spark, tmp_path / "w")
    requests_df = source.requests()
    users_df = source.users()
    for _ in range(2):
        set_grants(warehouse, requests_df, users_df, load_tables(source))
        assert rows(
            read_stored_permissions(delete_users(warehouse, requests_df, users_df))
        ) == [
            ("admin_users", "b", ""),
            ("user_category_access", "u", "Toys"),
            ("user_store_access", "u", "S2"),
        ]
    set_store_grants = partial(
        set_one_users_grants,
        warehouse,
        users_df,
        load_tables(source),
        grants.STORE_GRANTS,
    )
    with pytest.raises(ValueError, match="superseded"):
        set_store_grants(caller_id="b", user_id="u", items=[], requested_at=at(31))


def test_log_replay_authorizes_using_permissions_at_request_time(spark, tmp_path):
    shop = Shop(tmp_path / "source").store("S1", "One").store("S2", "Two")
    shop.product("P", "Toys", "Cars").product("Q", None, "Odd").user("u", ["S1"])
    for admin_id in "abcde":
        shop.user(admin_id, ["S9"], ["Toys"], admin=True)
    # Each admin tries to delete the next, so every second admin is deleted before their request runs.
    shop.request("set_stores", "b", "u", store_codes=["S2"])
    for caller_id, target_id in zip("abcd", "bcde", strict=True):
        shop.request("delete_user", caller_id, target_id, copies=2)
    shop.request("set_stores", "d", "u").request(
        "set_stores", "e", "d", store_codes=["S1"]
    )
    shop.request("delete_user", "e", "e").request("report", "e").request(
        "report", "u", day=30
    )
    source_dir = shop.request("other", "a").write()
    warehouse_dir = str(tmp_path / "warehouse")
    deleted_access = (None, None, None)
    stale_access = ([], ["Toys"], ["Cars"])
    expected = [
        (1, "u", "accepted", ["S2"], ["Toys"], ["Cars", "Odd"]),
        (2, "b", "accepted", *deleted_access),
        (3, "c", "not_authorized", *stale_access),
        (4, "d", "accepted", *deleted_access),
        (5, "e", "not_authorized", *stale_access),
        (6, "u", "not_authorized", ["S2"], ["Toys"], ["Cars", "Odd"]),
        (7, "d", "unknown_user", *deleted_access),
        (8, "e", "accepted", *deleted_access),
        (9, "e", "not_authorized", *deleted_access),
        (10, "u", "accepted", ["S1"], ["Toys"], ["Cars", "Odd"]),
    ]
    for _ in range(2):
        assert (
            rows(
                jobs.request_log_replay(spark, source_dir, warehouse_dir).drop(
                    "request_kind"
                )
            )
            == expected
        )
        release = Warehouse(spark, warehouse_dir).current()
        assert rows(release.read("user_store_access")) == [
            ("a", "S9"),
            ("c", "S9"),
            ("u", "S2"),
        ]
        assert rows(release.read("admin_users")) == [("a",), ("c",)]
