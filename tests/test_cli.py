"""End-to-end CLI tests, from dump files to reports and predictions."""

import json
from pathlib import Path

import pytest

from postlytics.cli import main
from tests.builders import write_dump

TEXTS = ("we need a boat", "donate blankets", "the bridge is down", "sunny at last")


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args):
        exit_code = main(["--home", f"{tmp_path}/home", *map(str, args)], spark)
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out)

    return run_command


def read_output_rows(result: dict) -> list[dict]:
    part_files = Path(result["written_to"]).glob("part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_train_rejects_json_without_text_column(run, tmp_path):
    write_dump(
        tmp_path / "cleaned", "a_cleaned.jsonl", [{"id": 1, "created_at": "2023-09-04"}]
    )
    prepared_path = run("prepare", tmp_path / "cleaned")["written_to"]
    assert run("train", "--from-json", prepared_path).endswith("missing: text_full\n")


def test_commands_handle_empty_home_dir(run):
    assert run("status") == {
        "files_total": 0,
        "first_files": [],
        "model_present": False,
    }
    assert len(run("labels")["keywords"]) == 39
    assert "No prepared posts" in run("report", "tot_rows")
    assert "train one first" in run("predict", "help")


def test_named_query_writes_results_to_home_dir(run, tmp_path, empty_dir):
    run("query", "tot_rows", empty_dir)
    (part_file,) = (tmp_path / "home/results/tot_rows").glob("part-*")
    assert json.loads(part_file.read_text()) == {"tot_rows": 0}


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "sampled_hour_estimates" in capsys.readouterr().out
