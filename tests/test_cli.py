"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from lakerecon.cli import JOBS, EXIT_SCOPES_FAILED, main
from tests.support.landing import (
    make_topic_page,
    make_page,
    make_status_reading,
    make_scope,
    topic,
)
from tests.support.results import collect_sorted_rows, read_output_table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(landing, tmp_path):
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(topic("a")))
    dir_args = ["--input-dir", landing.path, "--output-dir", str(tmp_path)]
    result_path = tmp_path / "result"
    main(
        [
            "export_table_script",
            *dir_args,
            "--catalog-name",
            "main",
            "--result",
            str(result_path),
        ]
    )
    ((statement,),) = collect_sorted_rows(pq.read_table(result_path), "statement")
    assert "`main`.`s`.`a`" in statement


def test_streaming_job_respects_files_per_batch_and_prints_result(
    landing, tmp_path, capsys
):
    landing.add("phase_readings", make_status_reading(1, "first_topic", "RUNNING", 1))
    landing.add("phase_readings", make_status_reading(2, "second_topic", "RUNNING", 2))
    dir_args = ["--input-dir", landing.path, "--state-dir", str(tmp_path / "state")]
    main(["detect_ready_topics_stream", *dir_args, "--files-per-batch", "1"])
    assert "second_topic" in capsys.readouterr().out
    assert len(list((tmp_path / "state" / "ready_topics").iterdir())) == 2


def test_missing_directory_raises_file_not_found(landing, tmp_path):
    missing_dir = str(tmp_path / "missing")
    with pytest.raises(FileNotFoundError, match="No run has stored"):
        main(["diff_tables", "--input-dir", landing.path, "--state-dir", missing_dir])
    with pytest.raises(FileNotFoundError, match="storage_events"):
        main(
            [
                "refresh_on_commit",
                "--input-dir",
                missing_dir,
                "--state-dir",
                str(tmp_path),
            ]
        )


@pytest.mark.parametrize(
    "job", ["reconcile", "repair_catalog_drift", "register_when_listed"]
)
def test_stateful_job_requires_state_dir(landing, capsys, job):
    with pytest.raises(SystemExit):
        main([job, "--input-dir", landing.path])
    assert "needs --state-dir" in capsys.readouterr().err


def test_failed_scope_returns_error_code_after_syncing_other_scopes(landing, tmp_path):
    landing.add("sync_scopes", make_scope(), make_scope("down", "d"))
    landing.add(
        "topic_pages", make_topic_page(topic("a")), make_page(None, "down", ok=False)
    )
    command = [
        "sync_tables",
        "--input-dir",
        landing.path,
        "--output-dir",
        str(tmp_path),
    ]
    assert main(command) == EXIT_SCOPES_FAILED
    assert collect_sorted_rows(
        read_output_table(tmp_path, "table_changes"), "table_name"
    ) == [("a",)]
    landing.add("topic_pages", make_topic_page(cluster="down", snapshot=2))
    assert main([*command, "--fresh-export"]) == 0
    assert collect_sorted_rows(
        read_output_table(tmp_path, "table_changes"), "table_name"
    ) == [("a",)]
