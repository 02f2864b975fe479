"""Tests for KeyedTable-backed inventory, tags and change feed. Malformed files are synthetic."""

from fleetscope.plans import storage
from fleetscope.plans.definitions import load_sql_definitions
from fleetscope.plans.storage.inventory import VolumeStore
from fleetscope.sources import keyed
from fleetscope.sources.keyed import KeyedTable
from tests.builders import read_growing_table, at, files, values
from tests.comparison import assert_matches_sql
from tests.dirty_fleet import generate_dirty_fleet


def make_request(action: str, key: str, value: str | None, *resource_ids: str) -> dict:
    return {
        "action": action,
        "namespace": "n",
        "key": key,
        "value": value,
        "resource_ids": resource_ids,
    }


def test_single_row_upsert_writes_one_bucket_and_tombstone_survives_compaction(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)
    schema = "id bigint, note int, version int, is_deleted boolean"
    table = KeyedTable(spark, out_dir, schema, ["id"])

    def make_records(ids: range, version: int, is_deleted: bool = False):
        exprs = (
            f"{version} AS note",
            f"{version} AS version",
            f"{is_deleted} AS is_deleted",
        )
        return spark.range(ids.start, ids.stop).selectExpr("id", *exprs)

    table.create(make_records(range(100), 0), expected_bytes=0)
    initial_dirs = set(table.buckets.live_folders())
    table.apply(table.revisions(make_records(range(7, 8), 1)))
    assert len(set(table.buckets.live_folders()) - initial_dirs) == 1
    assert values(table.read().filter("note > 0 OR id = 7"), "id", "note") == [(7, 1)]

    for version, is_deleted in [(5, True), (3, False)]:
        table.apply(table.revisions(make_records(range(7, 8), version, is_deleted)))
        assert values(table.read(), "id") == [*range(7), *range(8, 100)]
    assert set(table.buckets.n_writes().values()) == {1}
    assert (
        len(initial_dirs & set(table.buckets.live_folders())) == len(initial_dirs) - 1
    )


def test_out_of_order_loads_match_full_replay(spark, data_dir, dirty_dir, out_dir):
    fleet = generate_dirty_fleet(seed=1)
    for landed_files in (fleet["landed_files"][300:], fleet["landed_files"][:400]):
        input_dir = data_dir(
            storage_volumes=fleet["storage_volumes"], landed_files=landed_files
        )
        storage.volume_change_feed(spark, input_dir, out_dir)
    store = VolumeStore(spark, out_dir)
    statements = load_sql_definitions()
    assert assert_matches_sql(
        store.inventory(), statements["volume_inventory_refresh"], dirty_dir
    )
    assert assert_matches_sql(store.tags(), statements["volume_tag_apply"], dirty_dir)


def test_change_feed_reports_net_changes_after_interruption(
    spark, data_dir, out_dir, stopped_at
):
    tag = {"namespace": "n", "tag_key": "k", "tag_value": "0"}
    volumes = [{"volume_id": "a", "tag_list": [tag]}]
    requests = [
        make_request("set", "k", None, "a"),
        make_request("set", "undone", "x", "a"),
    ]
    requests += [make_request("remove", "undone", None, "a"), "{"]
    first_batch = files("tag_json", *requests) + files(
        "volume_json", {"items": [{"id": "b"}]}, first_id=5
    )
    input_dir = data_dir(storage_volumes=volumes, landed_files=first_batch)
    storage.volume_change_feed(spark, input_dir, out_dir, cut_at=[at()])

    # Reuse the ID of an already loaded file, with content that would change a tag if reprocessed.
    second_batch = files("tag_json", make_request("set", "again", "x", "a"))
    second_batch += files(
        "tag_json", make_request("remove", "k", None, "a"), first_id=6
    )
    second_batch += files(
        "volume_json", {"items": [{"id": "b", "name": "named"}]}, first_id=7
    )
    input_dir = data_dir(storage_volumes=volumes, landed_files=second_batch)
    with stopped_at(KeyedTable, "apply"):
        storage.volume_change_feed(spark, input_dir, out_dir)
    interrupted_store = VolumeStore(spark, out_dir)
    assert values(interrupted_store.tags(), "tag_key", "tag_value") == [("k", None)]
    assert values(interrupted_store.feed(), "load_no") == [2, 2]

    changes_df = storage.volume_change_feed(spark, input_dir, out_dir)
    columns = [
        "load_no",
        "volume_id",
        "tag_key",
        "change_type",
        "volume_name",
        "old_tag_value",
    ]
    assert values(changes_df, *columns) == [
        (2, "a", "k", "update", None, "0"),
        (2, "b", None, "insert", None, None),
        (3, "a", "k", "delete", None, None),
        (3, "b", None, "update", "named", None),
    ]
    assert values(
        read_growing_table(spark, out_dir, "rejected_tag_requests"), "landing_id"
    ) == [4]
