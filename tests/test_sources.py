import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from spinlog.functions.clock import TimeRange
from spinlog.history import filter_by_time_ranges
from spinlog.plans.exports import load_exports
from spinlog.queries import overview
from spinlog.sources import scratch, sinks
from spinlog.sources.inputs import read_export_folder, read_landed
from spinlog.sources.sinks import Publication, Table
from spinlog.sources.warehouse import Warehouse
from tests.support import Stop, plays, rows, fail_at_commit, utc, write_file


@pytest.fixture
def names(table_of):
    return lambda *pairs: table_of("artists", pairs)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", "id bigint, name string", ["id"])


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    assert rows(table.read()) == []


def test_appends_upserts_and_replacements(table, names):
    columns_swapped = names((1, "a"), (2, "b")).select("name", "id")
    assert rows(table.append(columns_swapped)) == [(1, "a"), (2, "b")]
    snapshot = table.read()
    table.upsert(names((2, "c"), (3, "d")))
    table.upsert(names((3, "e")))
    table.append(names((4, "f")))
    assert rows(table.read()) == [(1, "a"), (2, "c"), (3, "e"), (4, "f")]
    table.replace(names((9, "z")))
    assert rows(table.read()) == [(9, "z")]
    assert rows(snapshot) == [(1, "a"), (2, "b")]
    assert len(table.obsolete_folders()) == 4


@pytest.mark.parametrize("action", ["append", "upsert", "replace"])
def test_uncommitted_write_is_not_visible(table, names, monkeypatch, action):
    table.append(names((1, "a")))
    fail_at_commit(monkeypatch, action)
    with pytest.raises(Stop):
        getattr(table, action)(names((2, "lost")))
    table.append(names((3, "c")))
    assert rows(table.read()) == [(1, "a"), (3, "c")]


def test_batch_replay_is_idempotent_after_compaction(table, names):
    table.append(names((1, "a")), batch_id=0)
    table.compact()
    assert rows(table.append(names((2, "b")), batch_id=0)) == [(1, "a")]
    assert rows(table.read()) == [(1, "a")]
    assert table.obsolete_folders() == []


def test_upserts_are_compacted_without_restoring_deleted_rows(
    table, names, monkeypatch
):
    monkeypatch.setattr(sinks, "UPSERTS_BEFORE_COMPACTION", 2)
    table = replace(table, deleted_when="name = ''")
    table.upsert(names((1, "a"), (2, "b"), (3, None)))
    table.upsert(names((1, "")))
    assert rows(table.read()) == [(2, "b"), (3, None)]
    assert all("replace" in file for file in table.read().inputFiles())


def test_time_range_filter_prunes_year_partitions(warehouse_of, table_of):
    scrobbles = warehouse_of().scrobbles
    timestamps = [None, 0, utc("2023-12-31 23:59:59"), utc("2024-01-01"), 2**62]
    scrobbles.append(table_of("scrobbles", plays(*((1, uts) for uts in timestamps))))
    for file in Path(scrobbles.root).glob("*/utc_year=2023/*.parquet"):
        # Corrupt the file on purpose so the read fails unless this partition is pruned.
        file.write_text("not parquet")
    recent = filter_by_time_ranges(scrobbles.read(), TimeRange(first=utc("2024-01-01")))
    assert rows(recent, "uts") == [(utc("2024-01-01"),), (2**62,)]


def test_publication_replaces_all_tables_atomically(spark, tmp_path, names):
    publication = Publication(spark, f"{tmp_path}/site")
    with pytest.raises(FileNotFoundError):
        publication.read()
    publication.replace({"one": names((1, "old")), "two": names((2, "old"))})
    failing_df = names((2, "new")).filter(raise_error("broken").isNull())
    with pytest.raises(PySparkException):
        publication.replace({"one": names((1, "new")), "two": failing_df})
    assert list(map(rows, publication.read().values())) == [[(1, "old")], [(2, "old")]]
    publication.replace({"one": names()})
    assert {name: rows(table) for name, table in publication.read().items()} == {
        "one": []
    }


def test_copy_leaves_source_unchanged_and_is_independent_after_compaction(
    spark, folder_of, names
):
    data_dir = folder_of(artists=[(1, "North")], scrobbles=plays((1, 10)))
    original = {file: file.read_bytes() for file in Path(data_dir).iterdir()}
    Warehouse.copy_of(spark, data_dir, f"{data_dir}-copy").artists.append(
        names((2, "South"))
    )

    reopened = Warehouse.copy_of(spark, data_dir, f"{data_dir}-copy")
    reopened.compact()
    history = reopened.history()
    assert rows(history.artists) == [(1, "North"), (2, "South")]
    assert rows(history.scrobbles, "uts") == [(10,)]
    assert all("-copy/" in file for file in history.scrobbles.inputFiles())
    assert {file: file.read_bytes() for file in Path(data_dir).iterdir()} == original


def test_copy_rejects_destination_with_unrelated_files(spark, folder_of):
    with pytest.raises(FileExistsError):
        Warehouse.copy_of(spark, folder_of(), folder_of())


def test_missing_table_fails_only_dependent_reports(spark, tmp_path):
    write_file(tmp_path / "scrobbles.parquet", "scrobbles", plays((1, 0)))
    assert rows(overview.available_years(spark, str(tmp_path))) == [(1970,)]
    with pytest.raises(Exception, match="no table at .*tracks.parquet"):
        rows(overview.track_counts(spark, str(tmp_path)))


def test_read_landed_supports_json_lines_and_csv(spark, tmp_path):
    (tmp_path / "fixes.json").write_text(
        json.dumps({"duration_text": "3:35", "seq": 1, "x": 0})
    )
    (tmp_path / "fixes.csv").write_text('seq,track_id,duration_text\n1,,"3:35"\n')
    for file_format in ("json", "csv"):
        fixes = read_landed(
            spark, f"{tmp_path}/fixes.{file_format}", "duration_fixes", file_format
        )
        assert rows(fixes) == [(1, None, "3:35")]


def test_read_export_folder_returns_one_row_per_json_file(spark, tmp_path):
    user_dir = tmp_path / "ada+bo c"
    user_dir.mkdir()
    (user_dir / "a 1.json").write_text("\ufeff[\n{}\n]", encoding="utf-8")
    (user_dir / "notes.txt").write_text("ignored")
    files = read_export_folder(spark, str(tmp_path))
    assert rows(files.drop("file_id", "unread")) == [
        ("ada+bo c", "a 1.json", "[\n{}\n]")
    ]
    assert rows(read_export_folder(spark, str(tmp_path), "cy"), "username") == [("cy",)]


def test_every_json_export_is_loaded_or_rejected(spark, tmp_path, warehouse_of):
    uploads = tmp_path / "_uploads 1"
    warehouse = warehouse_of()
    (uploads / "ada" / ".old").mkdir(parents=True)
    for name in ("a.json", "B.JSON", "_c.json", ".old/d.json"):
        (uploads / "ada" / name).write_text("[{}]")
    (uploads / "ada" / "empty.json").touch()
    assert load_exports(warehouse, read_export_folder(spark, str(uploads))).count() == 2
    assert rows(warehouse.rejected_exports.read(), "file_name", "reason") == [
        ("_c.json", "hidden_name"),
        ("d.json", "hidden_name"),
        ("empty.json", "empty"),
    ]


def test_working_tables_use_shared_directory_and_are_deleted_on_exit(spark, names):
    configured_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    shared_dir = Path(
        urlparse(configured_dir or spark.sparkContext.getCheckpointDir()).path
    )
    with scratch.working_tables(spark) as save:
        file = Path(urlparse(save(names((1, "a"))).inputFiles()[0]).path)
        assert file.exists() and shared_dir in file.parents
    assert shared_dir.exists() and not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
