"""Tests for the ingest pipeline: initial runs, restarts, incremental loads and reprocessing."""

import gzip
import json
import os
from pathlib import Path

import pytest
from postlytics.operators.cleaning import CLEANED_POST
from postlytics.plans.ingest import Ingest, read_previews, write_previews
from postlytics.sources import dumps
from postlytics.sources.filesystem import Folder, KeyValueLog
from tests.builders import write_dump
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def home(tmp_path) -> Path:
    """Create a home directory with landing files. The non-JSON lines simulate corrupt records."""
    home = tmp_path / "home [a]"
    first_post = {"id": 1, "text": "¡Ayuda! 🌊", "created_at": "2023-09-06T01:02:03.5Z"}
    write_dump(
        home / "landing", "a.json", ["", "cut off {", first_post, {"id": 2}, {"id": 2}]
    )
    write_dump(
        home / "landing", "B 100%.jsonl.gz", [{"limit": {"track": 7}}, {"id": 3}]
    )
    write_dump(home / "landing", "empty.jsonl", [])
    write_dump(home / "landing", "broken.jsonl", ["gateway busy"])
    return home


def job(spark, home: Path) -> Ingest:
    subdirs = ("landing", "cleaned", "previews", "prepared")
    return Ingest(spark, *(f"{home}/{subdir}" for subdir in subdirs))


def part_file_mtimes(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


ALL_IDS = {"a.json": (1, 2, 2), "B 100%.jsonl.gz": (0, 3)}


def test_previews_show_first_post_per_file_as_indented_unescaped_json(spark, home):
    pipeline = job(spark, home)
    pipeline.clean()
    previews = {
        row.file_name: row for row in read_previews(pipeline.previews).collect()
    }
    first_ids = {name: row.id for name, row in previews.items()}
    assert first_ids == {"a.json": 1, "B 100%.jsonl.gz": None}
    text = previews["a.json"].preview
    assert text == json.dumps(json.loads(text), indent=2, ensure_ascii=False)
    assert "¡Ayuda! 🌊" in text and list(json.loads(text)) == CLEANED_POST.names
    assert len(part_file_mtimes(home / "previews")) == 2
    standalone = write_previews(spark, f"{home}/landing", f"{home}/alone")
    assert_same_rows(
        collect_rows(read_previews(standalone)),
        collect_rows(read_previews(pipeline.previews)),
    )


def test_preview_finds_first_post_when_file_spans_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    write_dump(
        tmp_path / "landing",
        "a.json",
        ["x" * 1500, *({"id": 900 - n} for n in range(400))],
    )
    pipeline = job(spark, tmp_path)
    pipeline.clean()
    assert len(part_file_mtimes(tmp_path / "cleaned")) > 1
    assert read_previews(pipeline.previews).first().id == 900


def test_incremental_ingest_avoids_full_scan_of_large_store(spark, home, monkeypatch):
    pipeline = job(spark, home)
    pipeline.run()
    for i in range(2000):
        write_dump(home / "prepared", f"file_name=old{i}.json/part-0", ["never opened"])
    for i in range(100):
        pipeline.prepared.mark_complete({f"old{i}.json": "1@1"})
    write_dump(home / "landing", "_new.json", [{"id": 9}])
    listed_paths = []
    json_reads = []
    list_names = Folder.names
    read_json = Folder.read_json
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_paths.extend(list_names(*args)) or list_names(*args),
    )
    monkeypatch.setattr(
        Folder, "read_json", lambda *args: json_reads.append(1) or read_json(*args)
    )
    assert [run.files for run in pipeline.run()] == [("_new.json",)] * 2
    assert collect_rows(pipeline.prepared.read(["_new.json"]).select("id")) == [(9,)]
    assert not [path for path in listed_paths if "part-" in path]
    assert len(json_reads) <= KeyValueLog.SNAPSHOT_EVERY
    assert len(pipeline.prepared.complete_versions()) == 105


def test_preview_stops_reading_after_first_post(spark, tmp_path):
    # The file is deliberately truncated, so reading it to the end would fail.
    compressed = gzip.compress(
        b"".join(b'{"id":%d}\n' % id for id in range(1, 500_000))
    )
    (tmp_path / "a.json.gz").write_bytes(compressed[:-1000])
    previews = write_previews(spark, str(tmp_path), f"{tmp_path}/previews")
    assert collect_rows(read_previews(previews).select("id")) == [(1,)]


def test_input_with_only_corrupt_lines_is_not_reprocessed(spark, tmp_path):
    write_dump(tmp_path / "landing", "a.json", ["gateway busy"])
    assert [run.action for run in job(spark, tmp_path).run()] == ["ran", "ran"]
    assert [run.action for run in job(spark, tmp_path).run()] == ["skipped", "skipped"]
