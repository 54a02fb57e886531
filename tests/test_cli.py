"""End-to-end CLI tests using files on disk. Logs, sales and malformed input are synthetic."""

import json
import os
import shlex
import signal
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace import cli
from millrace.jobs import clickstream_sql, companies_sql, ingestion_sql, shop_orders_sql
from millrace.sources.relational import get_session_database
from millrace.streaming.topics import FolderTopic
from millrace.workspace import unique_name
from tests.support import (
    assert_rows,
    event,
    collect_rows,
    read_sorted_lines,
    wait_until,
    write_files,
)

SALES = "header\n1,2025-01-01,101,1,2,99.99,1\n2,2025-01-01,101,1,2,50,1\nbad\n"
LOG = '::1 - - [x] "GET /" 404 9\n::1 - - [x] "GET /" 200 9\n'
INVOICES = 'header\n1,a,"b, c",2,1000,UK\n2,a,b,1,2000,UK\n3,a,b,5,999.99,UK\n'
# Reference SQL for each command's expected output when run on the stored tables.
EXPECTED_OUTPUTS = {
    "user-states": clickstream_sql.USER_STATES,
    "archive": ingestion_sql.ARCHIVED_MESSAGES,
    "orders-by-item": shop_orders_sql.ITEM_TOTALS,
    "match-payments": shop_orders_sql.PAID_ORDERS,
    "query": companies_sql.DAILY_RETURNS,
}


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def execute(line: str) -> None:
        argv = shlex.split(line.replace("@", f"{tmp_path}/"))
        cli.execute(spark, cli.build_parser().parse_args(argv))

    return execute


@pytest.mark.parametrize(
    ("name", "content", "expected"),
    [
        ("word-count", " a  A b \n\na", ["A\t1", "a\t2", "b\t1"]),
        ("word-count --ignore-case", " a  A b ", ["a\t2", "b\t1"]),
        ("json-word-count", '{"title": "a\\tb a"}\n{}\n', ["a\t2", "b\t1"]),
        (
            "max-temperatures",
            "2000,1,1,35\n2000,1,2,40\n2001,1,1,-3",
            ["2000\t40", "2001\t-3"],
        ),
        ("raw-sales-totals", SALES, ["1\t149.99"]),
    ],
)
def test_commands_write_expected_text_output(
    command, tmp_path, name, content, expected
):
    write_files(tmp_path / "in", {"file.txt": content})
    command(f"{name} --source @in --output @out")
    assert read_sorted_lines(tmp_path / "out") == expected


@pytest.mark.parametrize(
    ("line", "content", "shown"),
    [
        ("top-patents --source @in --k 1", "123,50\n456,100", "|1|456|100|"),
        ("web-requests --source @in --output @out", LOG, "|::1|2|1|"),
        ("sales-totals --source @in --output @out", SALES, "|1|149.99|"),
        ("high-value-sales --source @in --output @out", SALES, "|1|99.99|true|"),
        ("validate-sales --stage @in --output @out", SALES, "|4|bad|field_count|"),
        (
            "load-sales --stage @in --table DB.t --on-error continue",
            SALES,
            "file.csv|3|1|",
        ),
        (
            "invoice-summary --source @in --output @out",
            INVOICES,
            "|UK|2|1500.0|4000.0|",
        ),
        ("load-invoices --source @in --table DB.t", INVOICES, "|1|UK|2|3000.0|"),
        (
            "load-filings --source @in --kind index --output @out",
            '[{"CIK":"01"}]',
            "|0|01|",
        ),
        (
            "inventory --source @in --output @out --replication 3",
            "12345",
            "|/|1|5|15|1|",
        ),
    ],
)
def test_commands_print_expected_report(
    command, tmp_path, capsys, database, line, content, shown
):
    write_files(tmp_path / "in", {"file.csv": content})
    command(line.replace("DB", database))
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_join_grades_and_inverted_index_commands(frame, command, tmp_path):
    write_files(
        tmp_path, {"students/a": "ID,Name\n1,Ada\n2,Bo", "grades/a": "1,A\n1,B\n3,C"}
    )
    command("join-grades --students @students --grades @grades --output @graded")
    assert read_sorted_lines(tmp_path / "graded") == ["1,Ada,A", "1,Ada,B"]

    frame("doc_id bigint, text string", (10, "a b a"), (2, "b")).write.parquet(
        f"{tmp_path}/docs"
    )
    command("inverted-index --source @docs --output @index")
    assert read_sorted_lines(tmp_path / "index") == ["a\tdoc_10", "b\tdoc_2,doc_10"]


def test_current_orders_shows_latest_order_per_key(command, inbox, capsys):
    inbox.deliver('{"item": "pen", "price": 2}', '{"item": "ink", "price": 3}', key="a")
    command(
        "current-orders --source @inbox --table @view --checkpoint @progress --once"
    )
    command("show-current-orders --table @view")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|ink|1|3.0|" in stdout and "pen" not in stdout


def test_correct_counts_writes_corrections(spark, command, inbox, tmp_path):
    inbox.deliver(event(1), event(15))
    (tmp_path / "counts").mkdir()
    command("correct-counts --source @inbox --table @counts --output @out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("old_count", "new_count"), [(0, 1)]
    )


def test_computes_statistics_for_migrated_partition(frame, command, database, capsys):
    frame("n int, dt string", (1, "a"), (2, "b")).write.saveAsTable(
        f"{database}.days", partitionBy="dt"
    )
    command(
        f"migrate-database --source {database} --target {database}_copy --location @copy"
    )
    command(f"analyze-partitions --table {database}_copy.days --partition dt=a")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in stdout
        for row in ('|days|{"dt":"b"}|created|1|', "|a|1|", "|b|NULL|NULL|")
    )


def test_json_bodies_are_framed_and_validated(
    spark, command, inbox, data_root, tmp_path
):
    inbox.deliver(event(1), event(2, value="5"))
    options = (
        f"--registry {data_root}/sf0.001/schema_versions.parquet --json-body --once"
    )
    command(
        f"encode-events --source @inbox --target @frames --checkpoint @one {options}"
    )
    command(f"decode-frames --source @frames --output @out --checkpoint @two {options}")
    decoded_df = spark.read.parquet(f"{tmp_path}/out").select("status", "id")
    assert_rows(decoded_df, [("ok", "e1"), ("bad_field", None)])


def test_list_queries_prints_descriptions(command, capsys):
    command("list-queries")
    assert "word_count_lower: How often each word occurs" in capsys.readouterr().out


def test_web_errors_refreshes_counts_on_rerun(spark, command, tmp_path, database):
    for error_count in (1, 2):
        write_files(tmp_path / "in", {f"{error_count}.log": LOG})
        relative_path = os.path.relpath(tmp_path / "error counts")
        command(
            f"web-errors --source @in --output '{relative_path}' --table {database}.errors"
        )
        assert_rows(spark.table(f"{database}.errors"), [("::1", error_count)])


def test_imports_jdbc_table_and_copies_to_csv(spark, frame, command, tmp_path):
    source_db = get_session_database(spark)
    table = unique_name("people")
    source_db.write(frame("id int, name string", (1, "x")), table)
    command(
        f"import-table --jdbc-url '{source_db.url}' --table {table} --split-by id --output @people"
    )
    command(
        "copy-table --from-format parquet --from-options path=@people"
        " --to-format csv --to-options path=@out sep=/"
    )
    assert read_sorted_lines(tmp_path / "out") == ["1/x"]


def test_streamed_views_are_rolled_up(command, inbox, tmp_path):
    for user_id in ("a", "b"):
        inbox.deliver(json.dumps({"user_id": user_id, "product": "lamp"}), "{}")
        command(
            "count-views --source @inbox --table @views --checkpoint @progress --once"
        )
    command("roll-up-views --table @views --output @out")
    assert collect_rows(pq.read_table(tmp_path / "out")) == [("lamp", 2)]
    assert len(pq.read_table(tmp_path / "views_rejects")) == 2


def test_encoded_events_round_trip_through_topic(
    spark, frame, command, inbox, data_dir, tmp_path
):
    inbox.deliver(event(0, value=2.5), "junk")
    options = f"--registry {data_dir}/schema_versions.parquet --once"
    command(
        f"encode-events --source @inbox --target @frames --checkpoint @a --version 4 {options}"
    )
    malformed_df = frame("msg_key string, payload binary", (None, b"no frame"))
    FolderTopic(f"{tmp_path}/frames", "framed_events", "binary").publish(malformed_df)
    command(f"decode-frames --source @frames --output @out --checkpoint @b {options}")

    decoded_df = spark.read.parquet(f"{tmp_path}/out").select(
        "status", "value", "channel", "payload"
    )
    assert_rows(
        decoded_df, [("ok", 2.5, "web", None), ("bad_frame", None, None, b"no frame")]
    )


def test_daily_summaries_and_country_counts_accept_avro_frames(
    spark, frame, command, inbox, data_dir, tmp_path
):
    inbox.deliver(event(0, value=2.5), event(1, value=1), event(30, user_id="u2"))
    options = f"--registry {data_dir}/schema_versions.parquet --once"
    command(f"encode-events --source @inbox --target @frames --checkpoint @a {options}")
    malformed_df = frame("msg_key string, payload binary", (None, b"no frame"))
    FolderTopic(f"{tmp_path}/frames", "framed_events", "binary").publish(malformed_df)
    frame("user_id string, country string", ("u1", "Utopia")).write.parquet(
        f"{tmp_path}/users"
    )

    options += f" --source @frames --topic framed_events --jdbc-url '{get_session_database(spark).url}'"
    for job, name in [
        ("daily-summaries", "days"),
        ("country-counts --profiles @users", "counts"),
    ]:
        checkpoint_arg = f"--checkpoint @progress/{name}"
        command(
            f"{job} --output @{name} --table {unique_name(name)} {checkpoint_arg} {options}"
        )
    summaries_df = spark.read.parquet(f"{tmp_path}/days/summaries").drop("dt")
    assert_rows(summaries_df, [("u1", 2, 3.5), ("u2", 1, None)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/days/rejects").select("reason"),
        [("bad_frame",)],
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_rows(counts_df.select("country", "count"), [("Utopia", 2)])


def test_object_store_options_map_to_session_settings():
    line = "window-counts --source s --output o --checkpoint c --s3-endpoint http://s3.example"
    extra_args = ["--conf", "a=b=c", "--no-s3-path-style"]
    args = cli.build_parser().parse_args([*line.split(), *extra_args])
    settings = cli.session_settings(args)
    assert settings["fs.s3a.endpoint"] == "http://s3.example"
    assert settings["fs.s3a.path.style.access"] == "false"
    assert settings["a"] == "b=c"
    assert (args.every, args.starting) == ("30 seconds", "earliest")


def test_application_runs_until_sigterm(inbox, tmp_path):
    inbox.deliver(event(1), event(30))
    line = (
        f"-m millrace window-counts --master local[2] --source {inbox.path} --every '1 second'"
        f" --output {tmp_path}/out --checkpoint {tmp_path}/progress"
    )
    repo_root = Path(__file__).parents[1]
    with subprocess.Popen(
        [sys.executable, *shlex.split(line)], cwd=repo_root
    ) as process:
        try:
            commit_file = tmp_path / "progress/counts/commits/1"
            wait_until(
                lambda: commit_file.exists() or process.poll() is not None, seconds=240
            )
        finally:
            process.send_signal(signal.SIGTERM)
        assert process.wait(120) == 0
    assert pq.read_table(tmp_path / "out")["count"].to_pylist() == [1]
