"""Tests for queries with no SQL equivalent, using brute force, round trips or holdout accuracy."""

import json
import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds

from millrace.functions.times import to_instant
from millrace.jobs import (
    event_lake,
    framed_clickstream,
    framed_events,
    models,
    order_tables,
    posts,
    profiles,
    topic_upkeep,
)
from millrace.jobs.events_sql import EVENTS_CTE
from millrace.jobs.retail_sql import SALES_CTE
from millrace.jobs.web_logs_sql import CLIENT_ACTIVITY
from tests.plain_avro import read_frame, write_frame
from tests.support import assert_rows, neighbor_recall, collect_rows, run_sql


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda query: collect_rows(run_sql(query, data_dir))


@pytest.fixture(scope="module")
def schemas(sql):
    """Map each schema ID to its fields, ordered by schema version."""
    versions = sql(
        "SELECT schema_id, definition FROM schema_versions ORDER BY version_no"
    )
    return {
        schema_id: json.loads(definition)["fields"]
        for schema_id, definition in versions
    }


@pytest.fixture(scope="module")
def frames(sql, schemas):
    messages = sql("SELECT partition_no, msg_offset, payload FROM framed_topic")
    return [
        (partition, offset, *read_frame(payload, schemas))
        for partition, offset, payload in messages
    ]


@pytest.fixture(scope="module")
def embeddings(sql):
    return {
        post_id: vector
        for post_id, vector in sql("SELECT post_id, embedding FROM blog_posts")
        if len(vector or []) == 20
        and None not in vector
        and all(map(math.isfinite, vector))
    }


def test_encoded_events_match_reference_encoder(spark, data_dir, sql, schemas):
    schema_id, fields = next(iter(schemas.items()))
    field_names = [field["name"] for field in fields]
    columns = "partition_no, msg_offset, id, user_id, event_type, time_text, value"
    expected = [
        (
            partition,
            offset,
            write_frame(schema_id, fields, dict(zip(field_names, values)))
            .hex()
            .upper(),
        )
        for partition, offset, *values in sql(
            f"WITH {EVENTS_CTE} SELECT {columns} FROM valid_events"
        )
    ]
    assert_rows(framed_events.framed_messages_encode(spark, data_dir), expected)


def test_decoded_frames_match_reference_decoder(spark, data_dir, frames):
    expected = [
        (*metadata, *map((record or {}).get, framed_events.EVENT_FIELDS))
        for *metadata, record in frames
    ]
    assert_rows(framed_events.framed_messages_decode(spark, data_dir), expected)


def test_clickstream_summary_aggregates_by_user_and_day(spark, data_dir, sql, frames):
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    values_by_user_day = defaultdict(list)
    for *_, record in frames:
        if record and re.fullmatch(timestamp_pattern, record["event_time"]):
            with suppress(ValueError):
                event_time = datetime.fromisoformat(record["event_time"])
                day = (
                    event_time.astimezone(UTC) if event_time.tzinfo else event_time
                ).date()
                values_by_user_day[record["user_id"], day].append(record.get("value"))
    country_by_user = dict(sql("SELECT user_id, country FROM user_profiles"))
    expected = []
    for (user, day), values in values_by_user_day.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                user,
                day,
                country_by_user.get(user),
                len(values),
                sum(non_null) if non_null else None,
            )
        )
    assert_rows(
        framed_clickstream.registry_clickstream_summary(spark, data_dir), expected
    )


@pytest.mark.parametrize("reader_version", [3, 4])
def test_schema_evolution_resolves_records_to_reader_schema(
    spark, data_dir, schemas, frames, reader_version
):
    reader_fields = list(schemas.values())[reader_version - 1]
    expected = [
        (partition, offset, list(schemas).index(schema_id) + 1)
        + tuple(
            record.get(field["name"], field.get("default")) for field in reader_fields
        )
        for partition, offset, status, schema_id, record in frames
        if status == "ok"
    ]
    assert_rows(
        framed_events.framed_records_evolve(spark, data_dir, reader_version), expected
    )


def test_framed_window_counts_emit_only_finalized_windows(spark, data_dir, frames):
    events = [
        (datetime.fromisoformat(r["event_time"]), r["event_type"])
        for *_, r in frames
        if r
    ]
    epoch_events = [
        (ts.replace(tzinfo=ts.tzinfo or UTC).timestamp(), event_type)
        for ts, event_type in events
    ]
    watermark = max(epoch_events)[0] - 600
    counts = Counter(
        (int(ts // 300 * 300), event_type) for ts, event_type in epoch_events
    )
    result_df = framed_events.framed_window_counts_stream(spark, data_dir)
    assert_rows(
        result_df.select(
            unix_seconds(to_instant(col("window_start"))), "event_type", "count"
        ),
        [
            (start, event_type, n)
            for (start, event_type), n in counts.items()
            if start + 300 <= watermark
        ],
    )


def test_star_schema_preserves_events_with_one_to_one_surrogate_keys(
    spark, data_dir, sql
):
    result = event_lake.events_star_schema(spark, data_dir).toArrow()
    events_query = "SELECT event_id, ts, user_id, event_type, value, year(ts), month(ts), day(ts) FROM events"
    assert_rows(result.drop_columns(["user_key", "type_key"]), sql(events_query))
    for surrogate_key, natural_key in event_lake.DIMENSIONS.values():
        keys, values = zip(
            *set(collect_rows(result.select([surrogate_key, natural_key])))
        )
        assert None not in keys and len(keys) == len(set(keys)) == len(set(values))


def test_secondary_sort_orders_each_key_within_one_partition(spark, data_dir, sql):
    result = topic_upkeep.secondary_sort(spark, data_dir).toArrow()
    sort_columns = "arrived_at, partition_no, msg_offset"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY msg_key ORDER BY {sort_columns})"
    )
    assert_rows(
        result.drop_columns("output_no"),
        sql(f"SELECT msg_key, {row_number_expr}, {sort_columns} FROM event_topic"),
    )
    keys, partition_ids = zip(
        *set(collect_rows(result.select(["msg_key", "output_no"])))
    )
    assert len(keys) == len(set(keys)) and 0.4 < np.mean(partition_ids) < 0.6


def test_hot_keys_are_reported_with_exact_shares(spark, data_dir, sql):
    key_counts = Counter(key for (key,) in sql("SELECT msg_key FROM event_topic"))
    actual_shares = {
        key: share
        for key, share, _ in collect_rows(
            topic_upkeep.hot_message_keys(spark, data_dir)
        )
    }
    assert key_counts.most_common(1)[0][0] in actual_shares
    expected_shares = {
        key: count / key_counts.total() for key, count in key_counts.items()
    }
    assert actual_shares == {
        key: share for key, share in expected_shares.items() if share > 1 / 32
    }


def test_column_statistics_match_sql_aggregates(spark, data_dir, sql):
    column_stats = collect_rows(order_tables.table_column_stats(spark, data_dir))
    assert len(column_stats) == 6
    for column, *exact_stats, approx_distinct in column_stats:
        numeric_overrides = {
            "o_orderdate": "epoch(o_orderdate)",
            "o_orderstatus": "NULL",
            "o_orderpriority": "NULL",
        }
        numeric_expr = f"{numeric_overrides.get(column, column)}::DOUBLE"
        aggregates = f"count(*), count(*) - count({column}), min({numeric_expr}), max({numeric_expr})"
        [(*expected, distinct_count)] = sql(
            f"SELECT {aggregates}, count(DISTINCT {column}) FROM orders"
        )
        assert repr(exact_stats) == repr(expected)
        assert approx_distinct == pytest.approx(distinct_count, rel=0.15, abs=2)


def test_profile_masking_preserves_email_as_join_key(spark, data_dir, sql):
    masked = {
        row[0]: row[1:]
        for row in collect_rows(profiles.profile_masking(spark, data_dir))
    }
    originals = sql(
        "SELECT user_id, username, email, addr.street, country FROM user_profiles"
    )
    tokens = {email: masked[user_id][1] for user_id, _, email, _, _ in originals}
    assert tokens[None] is None and len(set(tokens.values())) == len(tokens)
    assert masked == {
        user_id: (
            name and name[0] + "*" * (len(name) - 1),
            tokens[email],
            None if street is None else "***",
            country,
        )
        for user_id, name, email, street, country in originals
    }


def test_approximate_neighbors_meet_recall_threshold(spark, data_dir, embeddings):
    nonzero_embeddings = {
        post_id: vector for post_id, vector in embeddings.items() if any(vector)
    }
    assert (
        neighbor_recall(
            posts.vector_neighbors_approx(spark, data_dir), nonzero_embeddings
        )
        >= 0.95
    )


def test_approximate_top_k_matches_exact_search_for_indexed_vector(
    spark, data_dir, embeddings
):
    query_vector = next(vector for vector in embeddings.values() if any(vector))
    exact_df = posts.vector_top_k(spark, data_dir, query_vector, ["cosine"]).drop(
        "metric"
    )
    assert_rows(
        posts.vector_top_k_approx(spark, data_dir, query_vector), collect_rows(exact_df)
    )


def test_post_clustering_converges(spark, data_dir, embeddings):
    clusters = dict(collect_rows(models.post_clusters(spark, data_dir)))
    assert clusters.keys() == embeddings.keys() and set(clusters.values()) == {0, 1, 2}
    points = np.array(list(embeddings.values()))
    labels = np.array([*map(clusters.get, embeddings)])
    distances = [
        np.linalg.norm(points - points[labels == c].mean(axis=0), axis=1)
        for c in range(3)
    ]
    assert np.mean(np.argmin(distances, axis=0) == labels) >= 0.99


def test_tuning_rmse_matches_numpy_least_squares(spark, data_dir, sql):
    columns = "line_no % 3, sales_amount, quantity, store_id, 1"
    rows = np.array(
        [
            r
            for r in sql(f"WITH {SALES_CTE} SELECT {columns} FROM sales")
            if None not in r
        ]
    )
    trials = collect_rows(models.sales_model_tuning(spark, data_dir))
    for features, fit_intercept, cv_rmse, holdout_rmse, is_best in trials:
        feature_indices = {"quantity": [2], "store_id": [3], "both": [2, 3]}[
            features
        ] + [4] * fit_intercept
        fold_rmses = []
        for fold in range(3):
            train = rows[rows[:, 0] != fold]
            test = rows[rows[:, 0] == fold]
            weights = np.linalg.lstsq(train[:, feature_indices], train[:, 1])[0]
            fold_rmses.append(
                np.sqrt(np.mean((test[:, feature_indices] @ weights - test[:, 1]) ** 2))
            )
        assert (cv_rmse, holdout_rmse) == pytest.approx(
            (np.mean(fold_rmses), fold_rmses[0]), rel=1e-9
        )
        assert is_best == (cv_rmse == min(trial[2] for trial in trials))
    assert len(trials) == 6


def test_ip_classifier_matches_maximum_likelihood_fit(spark, data_dir, sql):
    activity = sql(CLIENT_ACTIVITY)
    mean_errors = np.mean([errors for _, _, errors in activity])
    result = models.error_prone_ip_classifier(spark, data_dir).toArrow()
    expected = [
        (ip, requests, int(errors > mean_errors)) for ip, requests, errors in activity
    ]
    assert_rows(result.select(["ip", "req_count", "label"]), expected)

    _, requests, labels, is_test, probabilities, predictions = map(
        np.array, result.columns
    )
    features = np.column_stack([np.ones(len(requests)), requests])
    weights = np.zeros(2)
    for _ in range(50):
        x, y = features[~is_test], labels[~is_test]
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    assert probabilities == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=1e-3
    )
    assert (predictions == (probabilities > 0.5)).all() and 0.12 < is_test.mean() < 0.28


def test_sentiment_classifier_meets_holdout_accuracy_threshold(spark, data_root):
    rows = collect_rows(
        models.post_sentiment_classifier(spark, str(data_root / "sf0.1"))
    )
    assert {predicted for *_, predicted in rows} == set(models.SENTIMENTS)
    assert 0.15 < np.mean([is_test for _, label, is_test, _ in rows if label]) < 0.25
    assert (
        np.mean(
            [label == predicted for _, label, is_test, predicted in rows if is_test]
        )
        > 0.8
    )
