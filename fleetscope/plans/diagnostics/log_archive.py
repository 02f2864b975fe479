"""A persistent archive of the fleet's log entries, with a trigram index for file pruning.

Entries are partitioned by day and sorted by host and timestamp. The index stores the trigrams of
the lowercased words in each file's messages, and a search reads only files that contain all its
trigrams. Shorter word suffixes are also indexed, so terms of one or two characters can be found by
prefix match. Entries from the candidate files are then filtered with the exact search predicate.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.times import instant, utc_date
from fleetscope.plans.diagnostics.hosts import parse_log_entries
from fleetscope.sources.landed import read_landed_files, load_new_files
from fleetscope.sources.store import GrowingTable
from fleetscope.sources.workspace import output_dir
from fleetscope.validation import require, within

ENTRIES_PER_FILE = 500_000

_NGRAM_SIZE = 3
_ENTRY_SCHEMA = "landing_id bigint, line_no int, host string, ts timestamp, message string, log_date date"
_POSTING_SCHEMA = "gram string, log_date date, file string"


@dataclass(frozen=True)
class LogSearch:
    """A search for messages that contain all ``terms`` as case-insensitive literal substrings.

    Attributes:
        lookback: Sets an exclusive lower time bound of the job's ``as_of`` minus this duration.
        after: Exclusive lower bound on the entry timestamp.
        through: Inclusive upper bound on the entry timestamp.
    """

    terms: Sequence[str] = ()
    lookback: timedelta | None = None
    after: datetime | None = None
    through: datetime | None = None

    def __post_init__(self) -> None:
        require(
            {
                "terms must be a list": not isinstance(self.terms, str),
                "give lookback or after, not both": self.lookback is None
                or self.after is None,
            }
        )

    def is_hit(self, as_of: datetime) -> Column:
        """Return a predicate for entries that match the search terms and time range."""
        after, ts = self._start(as_of), F.col("ts")
        return _all_of(
            [F.lower("message").contains(term.lower()) for term in self.terms]
            + ([ts > instant(after)] if after else [])
            + ([ts <= instant(self.through)] if self.through else [])
        )

    def covers_day(self, as_of: datetime) -> Column:
        """Return a predicate for ``log_date`` partitions that overlap the search's time range."""
        after = self._start(as_of)
        log_date = F.col("log_date")
        return _all_of(
            ([log_date >= utc_date(instant(after))] if after else [])
            + ([log_date <= utc_date(instant(self.through))] if self.through else [])
        )

    @property
    def grams(self) -> list[str]:
        """The n-grams a file must contain to match. The empty n-gram is indexed for every file."""
        words = [
            word for term in self.terms for word in term.lower().split(" ") if word
        ]
        offsets = [
            (word, i)
            for word in words
            for i in range(max(len(word) - _NGRAM_SIZE + 1, 1))
        ]
        return sorted({"", *[word[i : i + _NGRAM_SIZE] for word, i in offsets]})

    def _start(self, as_of: datetime) -> datetime | None:
        return self.after if self.lookback is None else as_of - self.lookback


SAVED_SEARCHES = (
    LogSearch(["master"], timedelta(days=15)),
    LogSearch(["tempdb"], timedelta(days=15)),
    LogSearch([], timedelta(days=7)),
    LogSearch(["sign-in refused", "NIÑO"]),
    LogSearch(["風車"]),
    LogSearch(["100%"]),
)


class LogArchive:
    """A log archive stored under ``root``. New entries become searchable once fully indexed."""

    def __init__(
        self, spark: SparkSession, root: str, entries_per_file: int = ENTRIES_PER_FILE
    ):
        require(within("entries_per_file", entries_per_file, 1))
        self._root = root
        self._entries = GrowingTable(
            spark,
            f"{root}/entries",
            _ENTRY_SCHEMA,
            partition_by=["log_date"],
            write_options={
                "maxRecordsPerFile": str(entries_per_file),
                "compression": "zstd",
            },
        )
        self._index = GrowingTable(spark, f"{root}/grams", _POSTING_SCHEMA)

    def load(self, logs: DataFrame) -> None:
        """Ingest entries from log files that have not been archived yet."""
        load_new_files(
            f"{self._root}/archived_files", logs, self._index.last_part(), self._add
        )

    def hits(self, searches: Sequence[LogSearch], as_of: datetime) -> DataFrame:
        """Return one row per entry and matching search, with a 1-based ``search_no``."""
        search_numbers = [
            F.when(search.is_hit(as_of), n) for n, search in enumerate(searches, 1)
        ]
        entries = self._entries.read_paths(self.files_to_open(searches, as_of))
        return entries.select(
            F.explode(F.array_compact(F.array(*search_numbers))).alias("search_no"), "*"
        )

    def files_to_open(
        self, searches: Sequence[LogSearch], as_of: datetime
    ) -> list[str]:
        """Use the index to find files that may contain a match for any of the searches."""

        def build_predicate(
            combine: Callable, transform: Callable[[Column], Column]
        ) -> Column:
            return _any_of(
                search.covers_day(as_of)
                & combine(transform(_matches_ngram(gram)) for gram in search.grams)
                for search in searches
            )

        files = (
            self._index.read()
            .filter(build_predicate(_any_of, lambda is_match: is_match))
            .groupBy("log_date", "file")
            .agg(build_predicate(_all_of, F.bool_or).alias("is_needed"))
        )
        return [
            f"{self._entries.root}/{row.file}"
            for row in files.filter("is_needed").collect()
        ]

    def _add(self, part: str, logs: DataFrame) -> None:
        entries = parse_log_entries(logs).withColumn("log_date", utc_date("ts"))
        rebalanced = entries.hint("rebalance", "log_date")
        stored_entries = self._entries.add(
            part, rebalanced.sortWithinPartitions("log_date", "host", "ts")
        )
        # Paths are relative to the table root: write directory, date partition and file name.
        relative_path = F.substring_index("_metadata.file_path", "/", -3).alias("file")
        word = F.explode(F.split(F.lower("message"), " ")).alias("word")
        grams = F.regexp_extract_all(
            "word", F.lit(rf"(?s)(?=(.{{0,{_NGRAM_SIZE}}})).?")
        )
        words = stored_entries.select(word, "log_date", relative_path).distinct()
        postings = words.select(
            F.explode(grams).alias("gram"), "log_date", "file"
        ).distinct()
        self._index.add(part, postings.sortWithinPartitions("gram"))


def aggregate_daily_hits(hits: DataFrame) -> DataFrame:
    """Return hit count, first and last timestamps and latest message per search, host and day."""
    newest_first = F.struct(-F.unix_micros("ts"), "landing_id", "line_no")
    return hits.groupBy("search_no", "host", "log_date").agg(
        F.count("*").alias("n_hits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("message", newest_first).alias("last_message"),
    )


def _matches_ngram(gram: str) -> Column:
    return (
        F.col("gram").startswith(gram)
        if 0 < len(gram) < _NGRAM_SIZE
        else F.col("gram") == gram
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _refresh_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None, entries_per_file: int
) -> LogArchive:
    archive = LogArchive(
        spark, f"{output_dir(spark, out_dir)}/log_archive", entries_per_file
    )
    archive.load(read_landed_files(spark, data_dir, "log_text"))
    return archive


def log_archive_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searches: Sequence[LogSearch] = SAVED_SEARCHES,
    as_of: datetime = AS_OF,
    entries_per_file: int = ENTRIES_PER_FILE,
) -> DataFrame:
    """Ingest new logs into ``log_archive`` and summarize saved search hits by host and day.

    Lowering ``entries_per_file`` reduces the data scanned for rare terms but enlarges the index.
    """
    require({"give one or more searches": searches})
    archive = _refresh_archive(spark, data_dir, out_dir, entries_per_file)
    return aggregate_daily_hits(archive.hits(searches, as_of))


def log_archive_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: LogSearch = LogSearch(["tempdb"]),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest new logs into ``log_archive`` and return the entries that match ``search``."""
    archive = _refresh_archive(spark, data_dir, out_dir, ENTRIES_PER_FILE)
    return archive.hits([search], as_of).drop("search_no", "log_date")
