"""Example-based tests for column functions."""

import hashlib
import hmac
import math
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from millrace.functions import keys, masks, text, times, vectors
from millrace.functions.json_values import json_integer, json_number, parse_json
from millrace.functions.money import money_total
from millrace.functions.parsing import parse_as, parse_as_sql
from tests.support import collect_rows


@pytest.fixture
def check(frame):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        result_df = frame(f"x {data_type}", *((x,) for x in cases)).select(
            column_fn(col("x"))
        )
        assert (
            dict(zip(cases, (value for (value,) in collect_rows(result_df)))) == cases
        )

    return assert_cases


def test_words_splits_on_ascii_whitespace_only_and_drops_empty_tokens(check):
    check(
        text.words,
        {" a  A\tb\r\n": ["a", "A", "b"], "": [], "a\xa0b": ["a\xa0b"], None: None},
    )


def test_lower_case_follows_unicode_defaults(check):
    check(
        text.lower_case,
        {word: word.lower() for word in ["TITLE", "İI", "ΟΔΟΣ", "Straße"]},
    )


def test_split_once_splits_on_first_separator(check):
    cases = {"k::v::w": ["k", "v::w"], "::": ["", ""], "none": [None, None]}
    check(lambda x: array(*text.split_once(x, "::")), cases)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {
                "-007": -7,
                "+1": None,
                " 1": None,
                "1\n": None,
                "1.0": None,
                "9" * 19: None,
            },
        ),
        (
            "double",
            {"-1.50": -1.5, "2": 2.0, "1e3": None, ".5": None, "NaN": None, "": None},
        ),
        ("decimal(10,2)", {"10.99": Decimal("10.99"), "123456789.5": None}),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
    ],
)
def test_parsing_is_strict_in_column_api_and_sql(check, data_type, cases):
    check(lambda x: parse_as(x, data_type), cases)
    check(lambda _: expr(parse_as_sql("x", data_type)), cases)


def test_parse_json_requires_single_valid_value(check):
    invalid_inputs = [
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1",
        "",
        "['a']",
        "[NaN]",
        '{"a":1}',
        "null",
        None,
    ]
    check(
        lambda x: parse_json(x, "array<string>"),
        {' [1, "a"] ': ["1", "a"]} | dict.fromkeys(invalid_inputs),
    )


def test_json_numeric_parsing_rejects_mismatched_types(check):
    check(
        lambda x: json_number(F.parse_json(x)),
        {"5": 5.0, "1e2": 100.0, '"5"': None, "true": None},
    )
    check(
        lambda x: json_integer(F.parse_json(x), "int"),
        {"5": 5, "5.0": None, "4294967296": None},
    )


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(check):
    cases = {
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
        "2025-10-26T02:30:00.1234569+01:00": datetime(2025, 10, 26, 1, 30, 0, 123456),
        "1500-01-01T00:00:00Z": datetime(1500, 1, 1),
        "2025-02-30T00:00:00Z": None,
        "2025-03-30": None,
    }
    check(lambda x: times.to_utc(times.parse_instant(x)), cases)


def test_timestamp_ntz_round_trips_through_instant(check):
    timestamps = [
        datetime(2025, 3, 30, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ]
    check(
        lambda x: times.to_utc(times.to_instant(x)),
        {ts: ts for ts in timestamps},
        "timestamp_ntz",
    )
    expected_dates = {ts: ts.date() for ts in timestamps}
    check(
        lambda x: times.utc_date(times.to_instant(x)), expected_dates, "timestamp_ntz"
    )


def test_extracts_timestamp_from_uuid_v1(check):
    # The first case is the UUIDv1 example from RFC 9562.
    cases = {
        "C232AB00-9414-11EC-B3C8-9F6BDECED846": datetime(2022, 2, 22, 19, 22, 22),
        str(uuid.UUID(int=5, version=4)): None,
        "not an id": None,
    }
    check(keys.time_of_id, cases)


def test_time_id_generates_distinct_v1_uuids(frame):
    timestamp = datetime(2022, 2, 22, 19, 22, 22)
    df = frame("time timestamp_ntz, n int", (timestamp, 1), (timestamp, 2))
    ids = {
        uuid_str
        for (uuid_str,) in collect_rows(df.select(keys.time_id(col("time"), col("n"))))
    }
    assert [(uuid_str[:18], uuid.UUID(uuid_str).version) for uuid_str in ids] == [
        ("c232ab00-9414-11ec", 1)
    ] * 2


def test_buckets_and_holdout_split_have_expected_sizes(spark):
    ids_df = spark.range(20_000)
    bucket_sizes = dict(
        collect_rows(ids_df.groupBy(keys.key_bucket(col("id"), 4)).count())
    )
    assert bucket_sizes == pytest.approx(dict.fromkeys(range(4), 5_000), rel=0.05)
    assert ids_df.filter(keys.held_out(col("id"), 0.2)).count() == pytest.approx(
        4_000, rel=0.05
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([9e14, *[0.01] * 7, -9e14], 0.07),
        ([1.005], 1.01),
        ([1e40, 1.0], 1e40),
        ([None], None),
    ],
)
def test_money_totals_are_exact_to_the_cent(frame, amounts, total):
    assert collect_rows(frame("x double", *amounts).agg(money_total("x"))) == [(total,)]


def test_masks_preserve_nulls_and_count_code_points(check):
    check(masks.keep_first_character, {"🙂é!": "🙂**", "a": "a", "": "", None: None})
    check(masks.redact, {"": "***", None: None})


@pytest.mark.parametrize("secret", ["", "made-up test secret " * 5])
def test_hmac_mask_matches_stdlib_hmac_sha256(check, secret):
    expected_digest = hmac.new(
        secret.encode(), "é@example.org".encode(), hashlib.sha256
    ).hexdigest()
    check(masks.hmac_mask(secret), {"é@example.org": expected_digest, None: None})


@pytest.mark.parametrize("repeats", [1, 30])
def test_vector_metrics_in_low_and_high_dimensions(frame, repeats):
    query_vector = [0.2, 0.3, 0.4] * repeats
    vector_col = col("v")
    scores_df = frame(
        "v array<double>", [0.1, 0.2, 0.3] * repeats, [0.0] * 3 * repeats
    ).select(
        vectors.cosine_similarity(vector_col, query_vector),
        vectors.dot_product(vector_col, query_vector) / repeats,
        vectors.euclidean_distance(vector_col, query_vector) / math.sqrt(repeats),
    )
    nonzero_vector_scores, zero_vector_scores = collect_rows(scores_df)
    assert nonzero_vector_scores == pytest.approx((0.992583, 0.2, 0.173205), abs=1e-6)
    assert zero_vector_scores[:2] == (None, 0.0)


def test_is_valid_vector_requires_expected_dimension_and_finite_values(check):
    invalid_vectors = [
        (1.0,),
        (1.0, None),
        (1.0, math.nan),
        (math.inf, 1.0),
        (-math.inf, 1.0),
        (),
        None,
    ]
    cases = {(0.0, -3.0): True} | dict.fromkeys(invalid_vectors, False)
    check(lambda x: vectors.is_valid_vector(x, 2), cases, "array<float>")
