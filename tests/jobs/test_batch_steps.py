"""Tests for the side effects and query plans of batch jobs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from millrace.jobs import (
    event_lake,
    keyed_rows,
    order_tables,
    posts,
    product_views,
    profile_history,
    profiles,
    retail,
    word_counts,
)
from millrace.operators.quality import split_by_quality
from millrace.operators.statistics import read_column_statistics
from millrace.plans.explain import get_plan_nodes, get_scan_details
from millrace.sources.tables import TABLE_SCHEMAS
from millrace.sources.versioned import create_scratch_table
from tests.support import assert_rows, collect_rows

NUMBERED_LINES_SCHEMA = "file_path string, line_no bigint, line string"
SALE_LINE = "1,2025-01-01,101,1,2,99.99,1"


def make_numbered_lines(create_df, *lines):
    return create_df(
        NUMBERED_LINES_SCHEMA,
        *(("f", line_no, line) for line_no, line in enumerate(lines, start=1)),
    )


def test_raw_totals_count_invalid_lines_by_reason(frame, tmp_path):
    lines_df = make_numbered_lines(
        frame, "a,b,c,Product,d,Amount", SALE_LINE, SALE_LINE, " ", "x,y"
    )
    totals = retail.write_raw_totals(lines_df, f"{tmp_path}/out")
    assert_rows(totals.rows, [("1", 199.98)])
    assert totals.counters == {"read": 5, "blank": 1, "too_short": 1, "bad_amount": 1}


@pytest.mark.parametrize(
    ("lines", "rejected"), [([], 0), (["header", "x"], 1), (["h", SALE_LINE], 0)]
)
def test_rejected_sales_are_counted(frame, tmp_path, lines, rejected):
    result = retail.write_sales(make_numbered_lines(frame, *lines), str(tmp_path))
    assert result.counters == {"rejected": rejected}


def test_quality_checks_quarantine_rows_and_report_violations(spark, frame, tmp_path):
    rules = {"positive": col("n") > 0, "even": col("n") % 2 == 0}
    report = split_by_quality(frame("n int", 2, -1, 3, None), rules, f"{tmp_path}/out")
    assert (report.nulls, report.violations) == ({"n": 1}, {"positive": 1, "even": 2})
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/is_valid=false")
    assert_rows(quarantine_df, [(-1, ["positive", "even"]), (3, ["even"])])


def test_daily_table_is_external_and_supports_partition_overwrite_and_pruning(
    spark, frame, tmp_path, database
):
    day1 = datetime(2024, 1, 1)
    day2 = datetime(2024, 1, 2)
    table = f"{database}.events"
    events_df = frame("id int, ts timestamp_ntz", (1, day1), (2, day2), (3, None))
    event_lake.publish_daily_table(events_df, f"{tmp_path}/out", table)
    day1_files = list(tmp_path.glob("out/dt=2024-01-01/*"))

    result_df = event_lake.overwrite_daily_partitions(
        frame("id int, ts timestamp_ntz", (4, day2)), f"{tmp_path}/out", table
    )
    assert_rows(
        result_df.select("id", "dt"), [(1, "2024-01-01"), (4, "2024-01-02"), (3, None)]
    )
    assert (
        "2024-01-02"
        in get_scan_details(result_df.filter("dt = '2024-01-02'"), "PartitionFilters")[
            0
        ]
    )
    spark.sql(f"DROP TABLE {table}")
    assert list(tmp_path.glob("out/dt=2024-01-01/*")) == day1_files != []


def test_star_schema_rebuild_overwrites_existing_data(spark, frame, tmp_path, database):
    for day in (1, 2):
        events_df = frame(
            TABLE_SCHEMAS["events"],
            (day, datetime(2024, 1, day), None, "view", 1.0, ""),
        )
        events_df.write.parquet(f"{tmp_path}/raw{day}")
        event_lake.build_star_schema(
            spark, f"{tmp_path}/raw{day}", f"{tmp_path}/star", database
        )
    assert_rows(
        event_lake.read_star_schema(spark, database).select("event_id", "day"), [(2, 2)]
    )
    stats_df = read_column_statistics(spark, f"{database}.{event_lake.FACTS}")
    assert set(collect_rows(stats_df.select("row_count"))) == {(1,)}


def test_restores_profiles_to_point_in_time(spark, frame):
    profile_schema = "user_id string, username string, email string, age int"
    writes_df = frame(
        f"target string, op string, written_at timestamp_ntz, write_id bigint, {profile_schema}",
        ("profiles", "update", datetime(2025, 1, 1), 1, "u", "new", None, 2),
        ("profiles", "delete", datetime(2025, 1, 2), 2, "u", None, None, None),
    )
    table = create_scratch_table(spark, "restored")
    snapshot_df = frame(profile_schema, ("u", "old", "e", 1))
    changelog = profile_history.profile_log(writes_df)
    profile_history.restore_profiles(
        snapshot_df, changelog, datetime(2025, 1, 1), table
    )
    assert_rows(table.read(), [("u", "new", None, 2)])


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (posts.posts_since_time, "GreaterThanOrEqual(posted_at"),
        (posts.posts_keyword_search, "StringContains(content,Lantern)"),
        (retail.retail_load_validation, "EqualTo(folder,retail)"),
        (product_views.product_views_top_pairs, "EqualTo(topic,views)"),
        (keyed_rows.user_age_expiry, "LessThanOrEqual(written_at"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, query, pushed):
    assert pushed in get_scan_details(query(spark, data_dir), "PushedFilters")[0]


def test_posts_since_time_filters_by_user(spark, data_dir):
    all_posts = collect_rows(posts.posts_since_time(spark, data_dir))
    for users in ("usr_7", ["usr_7", "nobody"]):
        result_df = posts.posts_since_time(spark, data_dir, users=users)
        assert_rows(result_df, [row for row in all_posts if row[0] == "usr_7"])


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (word_counts.word_count_lower, "text:string"),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, query, columns):
    assert get_scan_details(query(spark, data_dir), "ReadSchema") == [
        f"struct<{columns}>"
    ]


@pytest.mark.parametrize(
    "query", [profiles.profile_flatten, order_tables.small_dimension_join]
)
def test_plan_has_no_shuffle_or_python_udf(spark, data_dir, query):
    assert not {"Exchange", "ArrowEvalPython"} & set(
        get_plan_nodes(query(spark, data_dir))
    )


def test_vector_search_applies_partial_top_k_before_shuffle(spark, data_dir):
    nodes = get_plan_nodes(posts.vector_top_k(spark, data_dir))
    assert nodes.count("Exchange") == 1 and "ArrowEvalPython" not in nodes
    assert nodes[nodes.index("Exchange") - 1] == "WindowGroupLimit"
