import hashlib
import math
import uuid
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from porchlight.flags import Flag, fan_out
from porchlight.functions import addresses, ordering
from porchlight.functions.embeddings import embedding_validation_error
from porchlight.functions.ids import stable_uuid
from porchlight.functions.keywords import keyword_answer, match_keyword_rule
from porchlight.functions.replies import is_yes, classify_reply
from porchlight.functions.text import render_template, plain_digits
from porchlight.models.answerers import KeywordClient
from porchlight.models.encoders import embed
from porchlight.session import session_settings
from tests.builders import make_df

few_examples = settings(max_examples=8, deadline=None, database=None)


def apply_column_function(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, column_fn, "string", expected)))
        == expected
    )


def assert_preserves_order(spark, key_fn, data_type, values):
    keys = apply_column_function(spark, key_fn, data_type, [*sorted(values), None])
    # Keys are concatenated into a composite position, so a suffix must not change the sort order.
    assert all(smaller + "~" < greater for smaller, greater in zip(keys, keys[1:]))


def test_feature_text_renders_arrays_nulls_and_missing_columns(spark):
    df = make_df(
        spark,
        "tags array<string>, note string",
        [(["a", None, "a", " B "], None), ([], ""), (None, "x")],
    )
    flag = Flag("f", ("tags", "absent", "note"), 0.9, "")
    assert [row.feature_text for row in fan_out(df, [flag]).collect()] == [
        "tags: a, a,  B \nabsent: \nnote: None",
        "tags: \nabsent: \nnote: ",
        "tags: None\nabsent: \nnote: x",
    ]


def test_substituted_values_are_not_expanded_recursively(spark):
    df = make_df(spark, "a string, b int", [("{b} $1 \\ %s", 3)])
    flag = Flag("f", (), 0.9, '{a}\n{b}{b} {"json": {b}} {}')
    assert fan_out(df, [flag]).first().prompt == '{b} $1 \\ %s\n33 {"json": 3} {}'


@pytest.mark.parametrize("name", ["absent", '"json": 1'])
def test_unknown_placeholder_raises_before_execution(spark, name):
    with pytest.raises(ValueError, match=name):
        fan_out(
            make_df(spark, "a string", []), [Flag("f", (), 0.9, "{a} {" + name + "}")]
        )


def test_fan_out_without_flags_returns_no_rows(spark):
    assert fan_out(make_df(spark, "a string", [("x",)]), []).collect() == []


def test_keyword_rules_match_between_spark_and_client(spark):
    expected = {
        "FULL-TIME Concierge, no pets": ("doorman", True),
        "Full‑Time doorman, pets allowed": ("doorman", False),
        "Carpet allowed": ("pet", True),
        "Pets allowed, no pet deposit, microwave": ("pet", False),
        "Microwave": ("microwave", True),
        "24/7 gym": ("none", False),
        "": ("none", False),
    }
    assert_maps(
        spark,
        lambda text: F.struct(match_keyword_rule(text), keyword_answer(text)),
        expected,
    )
    assert_maps(spark, keyword_answer, {None: False})
    assert all(
        KeywordClient().complete(text, 1) == str(answer)
        for text, (_, answer) in expected.items()
    )


def test_is_yes_requires_exact_match(spark):
    assert_maps(
        spark,
        is_yes,
        {
            "True": True,
            "true": False,
            "True\n": False,
            "True.": False,
            "": False,
            None: False,
        },
    )
    assert_maps(
        spark,
        lambda reply: classify_reply(reply, F.lit(200)),
        {
            "**TRUE**": "loose_true",
            "\n1 false2": "loose_false",
            "Truest": "unclear",
            "No, true": "unclear",
        },
    )


def test_plain_digits_accepts_only_short_ascii_digit_strings(spark):
    invalid_cases = dict.fromkeys(
        ["2.5", "-2", "+2", "2\n", "\t2", "٢", "1234567890", "Studio", "", None]
    )
    assert_maps(spark, plain_digits, {" 2 ": "2", "007": "007", **invalid_cases})


@few_examples
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_stable_uuid_matches_uuid5(spark, names):
    assert_maps(
        spark,
        stable_uuid,
        {
            None: None,
            **{name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names},
        },
    )


def test_parse_s3_uri_splits_bucket_and_key_at_first_slash(spark):
    expected = {
        "s3://b/p/q": ("b", "p/q"),
        "b/p\nq/": ("b", "p\nq/"),
        "s3://b": ("b", None),
        "s3://b/": ("b", ""),
        "S3://b/k": ("S3:", "/b/k"),
        "s3://s3://b": ("s3:", "/b"),
        "": ("", None),
        None: (None, None),
    }
    assert_maps(
        spark, lambda uri: F.struct(*addresses.parse_s3_uri(uri).values()), expected
    )


def test_is_safe_key_rejects_path_traversal_and_empty_segments(spark):
    unsafe = dict.fromkeys([None, "", "/a", "a/", "a//b", "..", "a/../b", "./a"], False)
    safe = dict.fromkeys(["a", ".a/_b", "...", "..\n", "a b/%2F"], True)
    assert_maps(spark, addresses.is_safe_key, safe | unsafe)


def test_embedding_validation_reports_first_failing_check(spark):
    cases = [
        ([3.0, -1e-40], None),
        ([0.0, -1.0], None),
        (None, "missing"),
        ([], "wrong_size"),
        ([1.0, None], "null_value"),
        ([math.inf, None], "null_value"),
        ([1.0, math.nan], "not_finite"),
        ([-math.inf, 0.0], "not_finite"),
        ([0.0, -0.0], "all_zero"),
    ]
    vectors, reasons = zip(*cases)
    assert apply_column_function(
        spark,
        lambda vector: embedding_validation_error(vector, 2),
        "array<float>",
        vectors,
    ) == list(reasons)


def test_word_counts_ignore_case_order_and_accented_characters(spark):
    first, second, zero_vector = apply_column_function(
        spark, embed, "string", ["Doorman, doorman; café", "CAF doorman doorman", "é!"]
    )
    caf_bucket = int(hashlib.md5(b"caf").hexdigest()[:8], 16) % 384
    assert first == second and {
        bucket: count for bucket, count in enumerate(first) if count
    } == {132: 2, caf_bucket: 1}
    assert zero_vector == [0] * 384


@few_examples
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=20, max_size=40))
def test_number_key_preserves_order(spark, values):
    assert_preserves_order(spark, ordering.number_key, "long", values)


@few_examples
@given(st.sets(st.text("a\0~￿\U0001f3e0", max_size=3), min_size=10))
def test_text_key_preserves_code_point_order(spark, values):
    assert_preserves_order(spark, ordering.text_key, "string", values)


def test_epoch_key_preserves_order(spark):
    assert_preserves_order(
        spark,
        ordering.epoch_key,
        "double",
        [-1.5, -1.25, 0.0, 1.7e9, math.nextafter(1.7e9, 2e9)],
    )


def test_time_key_preserves_order_across_dst_transition(spark):
    around_dst_gap = [
        datetime(2024, 3, 10, 1, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 10),
    ]
    boundary_values = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime.max,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_preserves_order(
            spark, ordering.time_key, "timestamp_ntz", around_dst_gap + boundary_values
        )


def test_any_text_in_braces_is_a_placeholder(spark):
    listing = make_df(spark, "`pet-policy` string", [("cats",)])
    assert (
        listing.select(render_template("{pet-policy}? {}", listing.schema)).first()[0]
        == "cats? {}"
    )
    with pytest.raises(ValueError, match="no such"):
        render_template("{no such}", listing.schema)
