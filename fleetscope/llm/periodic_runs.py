"""Detect and collapse periodic runs: consecutive repeats of the same word sequence in a text.

Generated spam, broken extractions and looping models produce such runs, with periods from one word
to whole pages. All runs of a text are found exactly, in O(n log n) time for n words, using a suffix
array with a wavelet tree over it (see ``kernels.runs``). Texts are processed within their
partitions, a megabyte at a time, without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.kernels.runs import detect_runs_in_batches
from fleetscope.validation import require, within

_RESULT_SCHEMA = """
    doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,
    collapsed string
"""


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a repetition to count as a run.

    Attributes:
        min_repeats: The minimum run length in periods.
        min_words: The minimum run length in words.
    """

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        require(
            within("min_repeats", self.min_repeats, 3)
            | within("min_words", self.min_words, 4)
        )


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``,
    a ``length`` and its smallest ``period``, and is maximal: no adjacent word extends it. Runs may
    overlap, and are ordered by start and then period. ``collapsed`` drops the words after the first
    period of each run and joins the remaining words with single spaces.

    A null or blank text has no words and no runs, and collapses to an empty string. Duplicate rows
    and rows with a null id each get an output row. Texts are never truncated, and use about 200
    bytes of memory per word. Other columns are ignored. Empty input gives empty output.
    """
    min_repeats = rule.min_repeats
    min_words = rule.min_words
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: detect_runs_in_batches(batches, min_repeats, min_words),
        _RESULT_SCHEMA,
    )


def longest_run(runs: Column | str) -> Column:
    """Return the run with the most words, the earliest on a tie, or null if there are no runs."""
    ranked = F.transform(runs, lambda run: F.struct(-run["length"], run.alias("run")))
    return F.array_min(ranked)["run"]
