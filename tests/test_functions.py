import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.archive.editing import edit_members
from emberwatch.functions import names, times, units
from emberwatch.functions.json_text import (
    drop_member,
    json_string,
    parse_json_number,
    with_json_object,
)
from emberwatch.functions.quoting import literal
from tests.builders import compact

_TRICKY_TEXT = st.sampled_from(
    ["Properties", '"Properties":', "a", "\\", '"},', "[{", "é🌊", ""]
)
_VALUES = st.recursive(
    st.none() | st.just(2.0) | _TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TRICKY_TEXT, children, max_size=3),
    max_leaves=6,
)
_OBJECTS = st.dictionaries(_TRICKY_TEXT, _VALUES, max_size=4)


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_sql_literals_and_json_strings_preserve_special_characters(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "[line\nbreak]", "🌊"]
    assert list(spark.sql(f"SELECT {', '.join(map(literal, texts))}").first()) == texts
    assert evaluate(spark, json_string("text"), [*texts, None]) == [
        *map(compact, texts),
        None,
    ]


def test_timestamps_use_utc_and_the_calendar_year(spark):
    # The second timestamp's UTC wall-clock time falls in a DST gap in the session time zone.
    epoch_millis = ["1735516800000", "1741487400007", "0", None]
    assert evaluate(
        spark, times.format_timestamps("timestamp_millis(bigint(text))"), epoch_millis
    ) == [
        "2024-12-30T00:00:00.000+0000",
        "2025-03-09T02:30:00.007+0000",
        "1970-01-01T00:00:00.000+0000",
        None,
    ]


def test_missing_timestamp_components_default_to_their_minimum(spark):
    cases = {
        "1970": 0,
        "1970-01-02": 86_400_000,
        "1970-01-01T01+01": 0,
        "1970-01-01T00:00:00.0019Z": 1,
        "1970-02-30": None,
    }
    assert evaluate(
        spark, f"unix_millis({times.parse_optional_time('text')})", cases
    ) == list(cases.values())


def test_metric_names_are_split_and_flattened(spark):
    key_expr = names.flatten_metric_names(names.extract_metric_name("text"))
    parts_expr = f"array({names.extract_application_id('text')}, {names.extract_executor_id('text')}, {key_expr})"
    cases = {
        "app-1.2.jvm.heap.used": ["app-1", "2", "jvm_heap_used"],
        "jvm.threads": [None, None, "jvm_threads"],
        "a.driver.hostName": ["a", "driver", "metric_hostName"],
        "..": ["", "", ""],
    }
    assert evaluate(spark, parts_expr, cases) == list(cases.values())


def test_unit_conversion_is_case_insensitive(spark):
    assert evaluate(
        spark, units.convert_durations("double(text)", "MicroSeconds"), ["1500"]
    ) == [1.5]
    assert evaluate(
        spark, units.convert_rates("double(text)", "nanoseconds"), ["2e9"]
    ) == [pytest.approx(2)]
    assert units.period_in_ms("+2", "MINUTES") == 120_000


@pytest.mark.parametrize(
    ("period", "unit"),
    [
        (0, "days"),
        ("2.5", "days"),
        ("1 ", "days"),
        (2**31, "days"),
        (1, "secs"),
        (5, "nanoseconds"),
    ],
)
def test_invalid_periods_raise_value_error(period, unit):
    with pytest.raises(ValueError):
        units.period_in_ms(period, unit)


def test_parse_json_number_returns_null_for_non_numbers(spark):
    assert evaluate(
        spark,
        parse_json_number("text"),
        ["-1", "2.5E-1", '"7"', '"NaN"', "true", "[1]", None],
    ) == [-1, 0.25, *[None] * 5]


def test_json_parsing_requires_exactly_one_complete_object(spark):
    # Synthetic inputs that are intentionally not valid JSON objects.
    invalid_texts = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1},{"a":1}',
        '{"a":1}]}',
        '{"timestamp":"2024"}],"x":[1',
        '{"Event":"SparkListenerJobEnd"}],"closed":true}',
        '{"a":1},{"_seal":0}]}',
        '1],"found":[{"_seal":0},{"a":1}',
        '{"a":"x","b":[1}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '[{"a":1}]',
        "1",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(text,) for text in [' {"a":1} ', '{"a":"x","b":2}', *invalid_texts]],
        "text STRING",
    )
    parsed = [
        row.found
        for row in with_json_object(
            df, "text", "STRUCT<a: INT, b: INT>", "found"
        ).collect()
    ]
    assert parsed == [(1, None), (None, 2), *[None] * len(invalid_texts)]


@settings(max_examples=12, deadline=None, database=None)
@given(objects=st.lists(_OBJECTS, min_size=20, max_size=20))
def test_drop_member_preserves_other_members_verbatim(spark, objects):
    expected = [
        compact({name: value for name, value in obj.items() if name != "Properties"})
        for obj in objects
    ]
    assert (
        evaluate(spark, drop_member("text", "Properties"), map(compact, objects))
        == expected
    )


def test_drop_member_handles_escapes_duplicate_keys_deep_nesting_and_large_values(
    spark,
):
    long_text = '\\",' * 100_000
    cases = {
        '{"a": 2.50, "Propert\\u0069es" : 1, "b":1e3}': '{"a": 2.50, "b":1e3}',
        '{"Properties":1,"a":1,"Properties":{}}': '{"a":1}',
        '{"Properties":' + "[1," * 300 + "1" + "]" * 300 + ',"a":1}': '{"a":1}',
        f'{{"a":"{long_text}","Properties":{{"b":"{long_text}"}}}}': f'{{"a":"{long_text}"}}',
        f'{{"Properties":{{"b":"{long_text}"}},"a":1}}': '{"a":1}',
    }
    assert evaluate(spark, drop_member("text", "Properties"), cases) == list(
        cases.values()
    )


@settings(deadline=None, database=None)
@given(found=_OBJECTS, indent=st.sampled_from([None, 2]))
def test_edit_members_changes_only_targeted_members(found, indent):
    text = json.dumps(found, indent=indent)
    assert edit_members(text, lambda name, value: (name, value)) == text
    edited = edit_members(
        text, lambda name, value: ("renamed", "1") if name == "a" else (name, value)
    )
    assert edited == json.dumps(
        dict(
            ("renamed", 1) if name == "a" else (name, value)
            for name, value in found.items()
        ),
        indent=indent,
    )


@pytest.mark.parametrize("member", ['"a":1', '"a":"of another type"'])
def test_json_parsing_has_no_depth_or_length_limit(spark, member):
    exprs = [
        "repeat('[', 1100) || repeat(']', 1100)",
        "repeat('9', 1100)",
        "'\"' || repeat('x', 21000000) || '\"'",
    ]
    values_df = spark.range(1).selectExpr(
        f"explode(array({', '.join(exprs)})) AS value"
    )
    json_expr = f"""'{{{member},"b":' || value || ',"c":3}}'"""
    for schema in ("STRUCT<a: INT, c: INT>", "STRUCT<a: INT, b: STRING, c: INT>"):
        assert (
            with_json_object(values_df, json_expr, schema, "found")
            .select("found.c")
            .collect()
            == [(3,)] * 3
        )


def test_json_parsing_accepts_long_keys_unless_malformed(spark):
    valid_keys = ["x" * 60_000, "\U0001f600" * 30_000, '\\u00e9\\"' * 30_000]
    # Synthetic keys that are intentionally malformed.
    malformed_keys = ["x" * 60_000 + suffix for suffix in ("\\q", "\t", '"')]
    rows = [
        (f'{{"a":"{"y" * 60_000}","{key}" :{{"{key}":2}},"c":3}}',)
        for key in valid_keys + malformed_keys
    ]
    df = with_json_object(
        spark.createDataFrame(rows, "text STRING"),
        "text",
        "STRUCT<a: STRING, c: INT>",
        "found",
    )
    assert (
        df.selectExpr("length(found.a)", "found.c").collect()
        == [(60_000, 3)] * 3 + [(None, None)] * 3
    )
