"""Edge case tests for column expressions."""

import pytest
from pyspark.sql import functions as F

from fleetscope.functions import labels, lists, names, numbers, templates, times
from tests.builders import at


@pytest.fixture
def apply(spark):
    """Return a helper that maps each key of an input-to-expected dict to an expression's result."""

    def evaluate(expression, cases: dict) -> dict:
        input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("value"))
        return dict(
            zip(
                cases,
                input_df.select(expression(F.col("value"))).toArrow()[0].to_pylist(),
            )
        )

    return evaluate


def test_parses_quantities(apply):
    cases = {"2": 2.0, "500m": 0.5, "1.5Gi": 1.5 * 2**30, "1.1G": 1.1e9, "1100M": 1.1e9}
    cases |= dict.fromkeys(["", "-1", "2g", "1e3", "2\n", "Gi", None])
    assert apply(numbers.parse_quantity, cases) == cases


def test_parses_only_valid_utc_timestamps(apply):
    cases = {"2024-04-01T00:00:01Z": at(seconds=1)}
    cases |= dict.fromkeys(
        ["2023-02-29T00:00:00Z", "2024-04-01T00:00:00", "2024-04-01T00:00:60Z"]
    )
    assert apply(times.parse_utc, cases) == cases


def test_utc_text_ignores_session_daylight_saving(apply):
    cases = {
        at(days=-22, hours=2.5): "2024-03-10 02:30:00",
        at(seconds=-0.5): "2024-03-31 23:59:59",
    }
    assert apply(times.utc_text, cases) == cases


def test_formats_durations(apply):
    cases = {
        0: "00:00:00",
        86399: "23:59:59",
        90061: "1.01:01:01",
        -1: None,
        None: None,
    }
    assert apply(times.duration_text, cases) == cases


def test_dots_inside_brackets_do_not_split_identifier(apply):
    cases = {
        "a.[b.c].d": ["a", "b.c", "d"],
        "[a]].b]": ["a].b"],
        "a..": ["a", "", ""],
        "[a.b": ["[a", "b"],
    }
    assert apply(names.dotted_parts, cases) == cases


def test_matches_pattern_treats_only_percent_as_wildcard(apply):
    cases = {
        "APP_1": True,
        "%_1": True,
        "a%p%": True,
        "ap_%": False,
        "%\\": False,
        "app.1": False,
    }
    assert (
        apply(lambda pattern: names.matches_pattern(F.lit("App_1"), pattern), cases)
        == cases
    )


def test_matches_wildcard_treats_only_asterisk_as_wildcard(apply):
    cases = {"x\nA_%": True, "a_%": True, "ab%": False, "a_b": False, "á_%": False}
    assert apply(lambda name: names.matches_wildcard(name, "*a_%"), cases) == cases


def test_parses_long_label_value_without_truncation(apply):
    line = 'm{a="' + '\\"x' * 50_000 + '"} 1'
    assert apply(labels.parse_sample_line, {line: None})[line]["label_values"] == [
        '"x' * 50_000
    ]


def test_requotes_label_values(apply):
    cases = {"": [], 'a=,b=x, "y",c=d=e': ['a=""', 'b="x, \\"y\\""', 'c="d=e"']}
    assert apply(labels.requoted_labels, cases) == cases


def test_groups_array_elements_by_field(apply):
    def get_keys_by_group(json_col):
        groups = lists.group_by_field(
            F.from_json(json_col, "array<struct<k: int>>"), "k"
        )
        return F.transform(groups, lambda group: group.k)

    cases = {'[{"k":2},{"k":1},{"k":2}]': [[1], [2, 2]], "[]": [], None: None}
    assert apply(get_keys_by_group, cases) == cases


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        ("{a}${none}_{none}_{a}_{none}.{a}", "x__y_x__y.x__y"),
        ("{none}-{a}", "x__y"),
        ("v{none}_{none}{none}", "v"),
        ("{none}_{none}", None),
    ],
)
def test_render_omits_null_token_and_its_separator(spark, template, expected):
    rendered = templates.render(
        template, {"a": F.lit("x__y"), "none": F.lit(None).cast("string")}
    )
    assert spark.range(1).select(rendered).first()[0] == expected
