"""Tests for detecting and repairing corrupt stripes. All corruption is injected by the tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetscope.operators.comparison import RowMismatchError
from fleetscope.plans import tables
from fleetscope.plans.tables.repair import (
    CopyMismatchError,
    HashTree,
    mirrored_copies,
    repair_stripes,
    write_mirrored,
)
from fleetscope.sources.store import VersionedTable
from tests.builders import at, values


@pytest.fixture
def rows(spark):
    return spark.range(-14, 14).selectExpr("id", "map('k', nullif(id, 3)) AS nested")


def stripe_file(replica, stripe: int) -> Path:
    """Return a stripe's Parquet file, deleting its CRC file so edits don't fail the checksum."""
    [file] = Path(*replica.table.live_folders([str(stripe)])).glob("*.parquet")
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return file


def rewrite(file: Path, transform) -> None:
    pq.write_table(transform(pq.ParquetFile(file).read()), file)


@pytest.mark.parametrize("n_stripes", [1, 2, 5, 8, 13])
def test_hash_tree_diff_returns_exactly_the_changed_leaves(n_stripes):
    tree = HashTree(tuple(map(str, range(n_stripes))))
    for changed in [set(), {0}, {n_stripes - 1}, set(range(0, n_stripes, 3))]:
        other = HashTree(
            tuple("x" if n in changed else str(n) for n in range(n_stripes))
        )
        assert tree.differing(other) == changed


def test_only_corrupt_stripes_with_intact_replica_are_rewritten(
    spark, rows, out_dir, stopped_at
):
    def load_replicas():
        return mirrored_copies(spark, "numbers", out_dir)

    def list_live_dirs():
        return {
            path
            for replica in load_replicas().values()
            for path in replica.table.live_folders()
        }

    write_mirrored(rows, "id", 7, load_replicas())
    primary, mirror = load_replicas().values()
    file_to_delete = stripe_file(primary, 1)
    file_to_delete.unlink()
    file_to_delete.parent.rmdir()
    rewrite(
        stripe_file(primary, 2),
        lambda table: table.set_column(0, "id", table["id"][::-1]),
    )
    stripe_file(mirror, 3).write_text("garbage")
    rewrite(stripe_file(mirror, 4), lambda table: pa.concat_tables([table, table[:1]]))
    for replica in (primary, mirror):
        rewrite(stripe_file(replica, 5), lambda table: table[1:])
    stripe_file(mirror, 6).with_name("stray.parquet").write_text("garbage")

    dirs_before = list_live_dirs()
    with stopped_at(VersionedTable, "publish_note"):
        repair_stripes(spark, load_replicas())
    assert list_live_dirs() == dirs_before

    report = values(
        repair_stripes(spark, load_replicas()),
        "copy_name",
        "stripe_no",
        "status",
        "row_count",
    )
    expected_repairs = {"mirror": (3, 4, 6), "primary": (1, 2)}
    assert report == [
        (
            (name, n, "lost", None)
            if n == 5
            else (name, n, "repaired" if n in stripes else "intact", 4)
        )
        for name, stripes in expected_repairs.items()
        for n in range(7)
    ]
    dirs_after = list_live_dirs()
    assert len(dirs_after - dirs_before) == len(dirs_before - dirs_after) == 5
    assert (
        "repaired" not in values(repair_stripes(spark, load_replicas()), "status")
        and list_live_dirs() == dirs_after
    )


def test_missing_replica_is_rebuilt_from_remaining_replica(
    spark, data_dir, out_dir, tmp_path
):
    log = [
        {"command_id": n, "record_type": "start", "command": "é😀"} for n in (-1, -1, 0)
    ]
    written = tables.table_copy_striped(
        spark, data_dir(command_log=log), out_dir, n_stripes=3
    )
    assert values(written, "stripe_no", "row_count") == sorted(
        [(0, 1), (1, 0), (2, 2)] * 2
    )

    report = tables.table_copy_repair(
        spark, out_dir, mirror_dir=str(tmp_path / "new disk")
    )
    assert values(report.filter("copy_name = 'mirror'"), *report.columns[1:]) == [
        (0, "repaired", 1, 2, at()),
        (1, "intact", 0, 0, None),
        (2, "repaired", 2, 4, at()),
    ]

    for stripe in (0, 2):
        stripe_file(
            mirrored_copies(spark, "command_log", out_dir)["primary"], stripe
        ).unlink()
    report = tables.table_copy_repair(
        spark, out_dir, mirror_dir=str(tmp_path / "new disk")
    )
    assert values(report.filter("status = 'repaired'"), "copy_name", "row_count") == [
        ("primary", 1),
        ("primary", 2),
    ]


def test_mismatched_rows_and_replicas_of_different_backups_are_rejected(
    spark, rows, out_dir
):
    replicas = mirrored_copies(spark, "numbers", out_dir)
    metadata = write_mirrored(rows, "id", 2, replicas)
    with pytest.raises(RowMismatchError):
        replicas["mirror"].write(
            replicas["primary"].read(metadata, [0]).limit(3), metadata, [0]
        )
    write_mirrored(rows.limit(5), "id", 2, {"primary": replicas["primary"]})
    with pytest.raises(CopyMismatchError):
        repair_stripes(spark, replicas)


@pytest.mark.parametrize("damage", ["overwritten", "cut off", "gone"])
def test_replica_with_unreadable_metadata_is_still_a_repair_source(
    spark, rows, out_dir, damage
):
    def load_replicas():
        return mirrored_copies(spark, "numbers", out_dir)

    write_mirrored(
        rows.filter("id > 0"), "id", 5, {"mirror": load_replicas()["mirror"]}
    )
    metadata = write_mirrored(rows, "id", 3, load_replicas())
    primary, mirror = load_replicas().values()
    stripe_file(primary, 0).write_text("garbage")
    rewrite(stripe_file(mirror, 1), lambda table: table[1:])
    intact_dirs = mirror.table.live_folders(["0", "2"])
    metadata_file = max(Path(mirror.table.root).glob("manifest/*/_NOTE"))
    metadata_file.write_text(
        metadata_file.read_text()[:50] if damage == "cut off" else "garbage"
    )
    if damage != "overwritten":
        metadata_file.with_name("._NOTE.crc").unlink()
    if damage == "gone":
        metadata_file.unlink()

    report = repair_stripes(spark, load_replicas()).filter("status != 'intact'")
    assert values(report, "copy_name", "stripe_no", "status") == [
        ("mirror", 1, "repaired"),
        ("primary", 0, "repaired"),
    ]
    assert load_replicas()["mirror"].record() == metadata
    assert (
        sorted(load_replicas()["mirror"].table.live_folders(["0", "2"])) == intact_dirs
    )
