from unittest.mock import patch

import pytest

from porchlight.cli import main
from porchlight.sources.workspace import generate_unique_name
from porchlight.streaming.listings import TaggedListings
from tests.builders import make_history_df, make_version
from tests.helpers import column


def test_tagging_twice_reuses_the_cache(spark, data_dir, tmp_path, caplog):
    table = generate_unique_name("tagged")
    command = [
        "tag",
        "--data",
        data_dir,
        "--feed",
        "0042",
        "--cache",
        f"{tmp_path}/cache",
    ]
    for _ in range(2):
        main([*command, "--table", table, "--location", f"{tmp_path}/table"])
    assert f"has_doorman: {spark.table(table).count()} hits, 0 misses" in caplog.text


def test_tag_multiple_feeds_into_one_table_and_report_sizes(
    spark, data_dir, tmp_path, capsys
):
    table = generate_unique_name("tagged")
    location_args = [
        "--cache",
        f"{tmp_path}/cache",
        "--table",
        table,
        "--location",
        f"{tmp_path}/table",
    ]
    for feed in "0042", "feed larch/east":
        main(
            [
                "tag",
                "--data",
                data_dir,
                "--feed",
                feed,
                "--keep-other-feeds",
                *location_args,
            ]
        )
    assert set(column(spark.table(table), "lp_provider_id")) == {
        "0042",
        "feed larch/east",
    }
    main(["sizes", table])
    assert capsys.readouterr().out.count(table) >= 2


def test_index_then_search(spark, data_dir, tmp_path, capsys):
    main(["index", "--data", data_dir, "--collection", str(tmp_path), "--show", "0"])
    main(["search", "--collection", str(tmp_path), "--count", "3", "heated pool"])
    assert capsys.readouterr().out.count("|heated pool|") == 3


def test_sql_with_bind_parameter(spark, data_dir, tmp_path, capsys):
    options = [
        "--view",
        "flag_configs",
        "--bind",
        "start",
        "pets",
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "sql",
            "--data",
            data_dir,
            *options,
            "SELECT flag FROM flag_configs WHERE startswith(flag, :start)",
        ]
    )
    assert "pets_allowed" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, data_dir, tmp_path):
    make_history_df(
        spark, [make_version(1, "A", security=["24/7 Doorman"])]
    ).write.parquet(f"{tmp_path}/in")
    main(
        [
            "stream",
            "--data",
            data_dir,
            "--arrivals",
            f"{tmp_path}/in",
            "--location",
            f"{tmp_path}/job",
            "tags",
        ]
    )
    tagged = TaggedListings(spark, f"{tmp_path}/job", []).read()
    assert column(tagged, "lp_custom_filter_tags") == [["has_doorman"]]


@pytest.mark.parametrize(
    "name, job", [("tags", "TaggedListings"), ("cache", "RequestServing")]
)
def test_stream_accepts_hosted_chat_model(spark, data_dir, tmp_path, name, job):
    location_args = [
        "--data",
        data_dir,
        "--arrivals",
        str(tmp_path),
        "--location",
        str(tmp_path),
    ]
    with patch(f"porchlight.cli.{job}") as mock_job, patch(
        "porchlight.cli.AnswerBook"
    ) as mock_answer_book:
        main(["stream", *location_args, "--chat-model", "some-model", name])
    assert mock_job.call_args.args[-1] is mock_answer_book.return_value
    assert mock_answer_book.call_args.args[2].connect.args == ("some-model",)


def test_lookup_by_feed_and_ids(spark, tmp_path, capsys):
    versions = [
        make_version(1, "WANTED", listing_id="it's"),
        make_version(2, "ELSEWHERE", listing_id="it's", feed="g"),
    ]
    make_history_df(spark, [*versions, make_version(3, "OTHER")]).write.parquet(
        f"{tmp_path}/listing_versions.parquet"
    )
    main(["lookup", "--data", str(tmp_path), "--feed", "f", "it's", "absent"])
    stdout = capsys.readouterr().out
    assert "WANTED" in stdout and "ELSEWHERE" not in stdout and "OTHER" not in stdout


def test_plan_writes_result_to_output_path(spark, data_dir, tmp_path):
    main(
        [
            "plan",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/report",
            "table_storage_report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 38
