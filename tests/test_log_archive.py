"""Tests that log archive searches prune files and return the same results as a full scan."""

import random

from fleetscope.plans.diagnostics.log_archive import LogArchive, LogSearch
from fleetscope.sources.landed import read_landed_files
from fleetscope.sources.store import GrowingTable
from tests.builders import at, files, values


def logs(spark, data_dir, *messages_per_file: list[str]):
    """Build a DataFrame of log files with one line per hour, starting at the as-of time."""
    bodies = [
        "\n".join(
            f"{at(hours=n):%Y-%m-%d %H:%M:%S}.000 {message}"
            for n, message in enumerate(messages)
        )
        for messages in messages_per_file
    ]
    return read_landed_files(
        spark, data_dir(landed_files=files("log_text", *bodies)), "log_text"
    )


def test_search_results_match_full_scan(spark, data_dir, out_dir):
    rng = random.Random(1)
    messages = [
        "".join(rng.choices("abAB  ñÑ風😀%_.\\\t", k=rng.randrange(12)))
        for _ in range(150)
    ]
    archive = LogArchive(spark, f"{out_dir}/with space", entries_per_file=5)
    archive.load(logs(spark, data_dir, messages))

    substrings = [message[1:end] for message, end in zip(messages, [2, 3, 4, 5, 9] * 2)]
    for terms in [
        *[[substring] for substring in substrings],
        [" "],
        ["Ñ", "😀"],
        ["absent"],
        [],
    ]:
        expected = [
            n
            for n, message in enumerate(messages, 1)
            if 30 < n - 1 <= 140
            and all(term.lower() in message.lower() for term in terms)
        ]
        search = LogSearch(terms, after=at(hours=30), through=at(hours=140))
        assert values(archive.hits([search], at()), "line_no") == expected


def test_rare_term_or_narrow_time_range_prunes_files(spark, data_dir, out_dir):
    messages = [f"backup {n} of master done" for n in range(240)]
    messages[100] = "Deadlock in 風車"
    archive = LogArchive(spark, out_dir, entries_per_file=12)
    archive.load(logs(spark, data_dir, messages))
    searches = [
        LogSearch(["master"]),
        LogSearch(["DEADLOCK IN"]),
        LogSearch(["車"]),
        LogSearch(["torn page"]),
    ]
    searches.append(LogSearch(after=at(days=9)))
    assert [len(archive.files_to_open([search], at())) for search in searches] == [
        20,
        1,
        1,
        0,
        2,
    ]


def test_load_is_incremental_and_resumes_after_interruption(
    spark, data_dir, out_dir, stopped_at
):
    archive = LogArchive(spark, out_dir)
    archive.load(logs(spark, data_dir, ["first"]))
    updated_logs_df = logs(spark, data_dir, ["changed since"], ["second"])
    with stopped_at(LogArchive, "_add"):
        archive.load(updated_logs_df)
    assert values(archive.hits([LogSearch()], at()), "message") == ["first"]
    for _ in range(2):
        archive.load(updated_logs_df)
        assert values(archive.hits([LogSearch()], at()), "message") == [
            "first",
            "second",
        ]
    assert GrowingTable(spark, f"{out_dir}/archived_files").read().count() == 2
