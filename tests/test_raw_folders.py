"""Tests for in-place reads and ingestion of raw files. All files, valid or not, are synthetic."""

import json
import os
from pathlib import Path

from fleetscope.plans import clusters, tables
from fleetscope.plans.tables.delimited import DelimitedFolder
from fleetscope.sources.landed import landing_table
from tests.builders import at, values


def write_raw_files(base_dir: Path, contents_by_path: dict[str, bytes]) -> str:
    for path, content in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
        os.utime(base_dir / path, (at().timestamp(),) * 2)
    return str(base_dir)


def test_ingests_each_whole_file_exactly_once(spark, tmp_path, out_dir):
    path_with_metadata = "kind=log_text/origin=a%2Fb+c/landed_at=2024-04-01T01%3A00%3A00Z,landing_id=7,.log"
    first_batch = {
        path_with_metadata: "é\r\n".encode(),
        "log_text/deep/er/h1/empty.log": b"",
        "other.txt": b"x",
    }
    second_batch = {
        path_with_metadata: b"changed",
        "log_text/h2/new.LOG": b"\xff",
        "log_text/.unfinished.log": b"x",
    }
    for batch in (first_batch, second_batch, {}):
        listing_df = tables.raw_folder_ingest(
            spark, write_raw_files(tmp_path / "r w", batch), out_dir, "*.log"
        )

    landing_df = landing_table(spark, out_dir).read()
    assert values(landing_df, "load_no", "origin", "kind", "landed_at", "body") == [
        (1, "a/b+c", "log_text", at(hours=1), "é\r\n"),
        (1, "h1", "log_text", at(), ""),
        (2, "h2", "log_text", at(), "\ufffd"),
    ]
    assert values(listing_df.filter("landing_id = 7"), "n_bytes") == [4]


def test_ingest_job_reads_raw_directory_or_landing_table(spark, tmp_path, out_dir):
    payload = json.dumps({"items": [{"metadata": {"name": "web"}}]}).encode()
    raw_dir = write_raw_files(tmp_path / "raw", {"service_json/east/1.json": payload})
    tables.raw_folder_ingest(spark, raw_dir, out_dir)
    for input_dir in (raw_dir, out_dir):
        services_df = clusters.service_endpoints(spark, input_dir)
        assert values(services_df, "cluster_name", "service_name") == [("east", "web")]


def test_external_table_reads_custom_delimited_format(spark, tmp_path, out_dir):
    raw_dir = write_raw_files(
        tmp_path / "raw",
        {"a.csv": b"'x;''y';1.5\n", "more/b.csv": b"'x;''y';1.5\nz;\n"},
    )
    source = DelimitedFolder(
        raw_dir, "name string, share double", separator=";", quote="'"
    )
    counts_df = tables.csv_external_table(spark, raw_dir, out_dir, folder=source)
    assert values(counts_df, "name", "share", "n_rows") == [
        ("x;'y", 1.5, 2),
        ("z", None, 1),
    ]
