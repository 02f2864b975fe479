"""Tests for custom panels and the label index used to select their series."""

import random
import re
from datetime import timedelta

import pytest

from fleetscope.options import parse_options
from fleetscope.plans import metrics
from fleetscope.plans.metrics.label_index import (
    METRIC_NAME_LABEL,
    LabelMatcher,
    SeriesIndex,
)
from fleetscope.plans.metrics.panels import Panel
from fleetscope.sources import store
from fleetscope.validation import InvalidOptions
from tests.builders import at, sample, values, write_rows


def meets(row: dict, matcher: LabelMatcher) -> bool:
    value = ((row["label_map"] or {}) | {METRIC_NAME_LABEL: row["metric"]}).get(
        matcher.label, ""
    )
    pattern = matcher.value if "~" in matcher.operator else re.escape(matcher.value)
    return bool(re.fullmatch(pattern, value, re.DOTALL)) != ("!" in matcher.operator)


def test_index_matches_full_scan_and_reads_each_file_once(
    spark, tmp_path, out_dir, stopped_at
):
    rng = random.Random(1)
    texts = ["", "a", "A", "ab", "a\nb", ".*"]
    labels = ["x", "y", METRIC_NAME_LABEL]

    def make_sample(instance_id: int) -> dict:
        label_map = {
            label: rng.choice(texts) for label in rng.sample(labels, rng.randint(0, 3))
        }
        return sample(
            0,
            1,
            instance_id=instance_id,
            metric=rng.choice(texts),
            label_map=label_map or None,
        )

    def make_matcher() -> LabelMatcher:
        operator = rng.choice(["=", "!=", "=~", "!~"])
        value = rng.choice([*texts, ".+", "a.*|"])
        return LabelMatcher(rng.choice([*labels, "absent"]), operator, value)

    rows = [make_sample(instance_id) for instance_id in range(120)]
    input_dir = tmp_path / "all samples"
    index = SeriesIndex(spark, out_dir)
    write_rows(input_dir / "first.parquet", "metric_samples", rows[:80] * 2)
    index.update(str(input_dir))
    write_rows(input_dir / "second.parquet", "metric_samples", rows[60:])
    with stopped_at(store.GrowingTable, "read"):
        index.update(str(input_dir))
    for _ in range(2):
        index.update(str(input_dir))
    assert [
        index.series.read_parts(part, part).count() for part in index.series.parts()
    ] == [80, 40]

    selections = {n: [make_matcher() for _ in range(n % 4)] for n in range(40)}
    assert values(index.select(selections), "selection", "instance_id") == [
        (n, row["instance_id"])
        for n, matchers in selections.items()
        for row in rows
        if all(meets(row, matcher) for matcher in matchers)
    ]


def test_panel_config_sets_reading_aggregation_and_time_grid(spark, data_dir):
    samples = [
        sample(seconds, value, metric="bytes", label_map={"disk": disk, "site": "x"})
        for disk, counts in {"a": [0, 30, 120], "b": [600, 60, 90]}.items()
        for seconds, value in zip((-60, -30, 0), counts)
    ]
    name_matchers = [{"label": METRIC_NAME_LABEL, "operator": "=", "value": "bytes"}]
    config = {
        "span": "30s",
        "step": "30s",
        "panels": [
            {
                "name": "least",
                "matchers": [],
                "aggregate": "min",
                "by": ["site", "absent"],
            },
            {
                "name": "now",
                "matchers": name_matchers,
                "reading": "instant_rate",
                "by": "disk",
            },
            {
                "name": "all",
                "matchers": name_matchers,
                "reading": "mean_rate",
                "aggregate": "sum",
            },
            {
                "name": "short",
                "matchers": name_matchers,
                "reading": "mean_rate",
                "window": "45s",
            },
            {
                "name": "none",
                "matchers": [name_matchers[0] | {"operator": "!="}],
                "window": "1h",
            },
        ],
    }
    options = parse_options(metrics.series_aggregate, config)
    result_df = metrics.series_aggregate(
        spark, data_dir(metric_samples=samples), **options
    )
    assert values(result_df, *result_df.columns) == [
        ("all", "", at(), 3.5, 2),
        ("least", "site=x,absent=", at(), 90, 2),
        ("now", "disk=a", at(), 3, 1),
        ("now", "disk=b", at(), 1, 1),
        ("short", "", at(), 2, 2),
    ]


@pytest.mark.parametrize(
    "panels",
    [
        lambda: [],
        lambda: [Panel("twice", []), Panel("twice", [])],
        lambda: [Panel("p", [LabelMatcher("x", "~", "a")])],
        lambda: [Panel("p", [LabelMatcher("x", "=~", "a)(b")])],
        lambda: [Panel("p", [], aggregate="mode")],
        lambda: [Panel("p", [], by=["x", "x"])],
        lambda: [Panel("p", [], window=timedelta(0))],
    ],
)
def test_invalid_panels_raise_before_reading_data(spark, panels):
    with pytest.raises(InvalidOptions):
        metrics.series_aggregate(spark, "nowhere", panels=panels())
