import json

import pytest

from spinlog.cli import main
from spinlog.sources.sinks import Publication
from tests.support import (
    history_item,
    lookup,
    page,
    playback,
    plays,
    rows,
    staged,
    track,
    utc,
    write_file,
)

PLAYED_AT = utc("2024-05-01")


@pytest.fixture
def run(spark, capsys):
    def run_command(name, /, **options):
        argv = [name]
        for option, value in options.items():
            argv += [
                f"--{option.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        assert main(argv) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data(folder_of):
    items = [
        history_item("North", "Tide", PLAYED_AT - 9),
        history_item("South", "Dune", PLAYED_AT + 9),
    ]
    return folder_of(
        artists=[(1, "North")],
        tracks=[track(1, 1, "Tide", duration_ms=0)],
        scrobbles=plays((1, PLAYED_AT)),
        play_pages=[page(1, items)],
        track_lookups=[lookup(1, "South", "Dune", {"duration": "120000"})],
        staged_plays=[staged(1, "East", "Wind", PLAYED_AT)],
        duration_fixes=[(1, 1, "1:00")],
    )


@pytest.fixture
def warehouse(run, data, tmp_path):
    run("copy", data=data, warehouse=tmp_path / "warehouse")
    return tmp_path / "warehouse"


def test_search_and_query_work_after_initial_refresh(spark, run, data, tmp_path):
    root = tmp_path / "warehouse"
    models_dir = tmp_path / "models"
    inputs = {
        "input": f"{data}/play_pages.parquet",
        "lookups": f"{data}/track_lookups.parquet",
    }
    counts = json.loads(
        run("refresh", warehouse=root, out=models_dir, as_of="2024-05-02", **inputs)
    )
    assert counts["scrobbles"] == {"attempted": 2, "inserted": 2}
    assert Publication(spark, str(models_dir)).read()["track_ranks"].count() == 2

    assert json.loads(run("check", data=root)) == []
    assert "Dune" in run("search", data=root, text="sou")
    assert "Wednesday" in run(
        "sql", data=root, statement="SELECT day_of_week FROM scrobbles"
    )
    run("query", name="total_time", data=root, years=2024, out=tmp_path / "minutes")
    assert rows(spark.read.parquet(f"{tmp_path}/minutes")) == [(2.0,)]


@pytest.mark.parametrize(
    ("name", "table", "options", "printed"),
    [
        (
            "ingest",
            "play_pages",
            {"to_ts": 1},
            '"scrobbles": {"attempted": 0, "inserted": 0}',
        ),
        (
            "backfill",
            "play_pages",
            {"from_ts": PLAYED_AT - 9, "to_ts": PLAYED_AT},
            "2024-05-01",
        ),
        (
            "load-staged",
            "staged_plays",
            {},
            '"tracks": {"attempted": 1, "inserted": 1}',
        ),
        ("fix-durations", "duration_fixes", {}, '{"applied": 1}'),
        ("repair-artist", "duration_fixes", {"rank_by": "tracks"}, "60000"),
    ],
)
def test_jobs_print_run_summary(run, data, warehouse, name, table, options, printed):
    assert printed in run(
        name, warehouse=warehouse, input=f"{data}/{table}.parquet", **options
    )


def test_load_exports_reads_json_directory(run, tmp_path):
    export_dir = tmp_path / "ada"
    export_dir.mkdir()
    (export_dir / "a.json").write_text(
        json.dumps([playback("North", "Tide", 9, 1)], indent=2)
    )
    output = run(
        "load-exports", warehouse=tmp_path / "warehouse", input=export_dir, raw=True
    )
    assert json.loads(output) == {"playbacks": 1}


def test_stream_resumes_from_checkpoint(run, warehouse, tmp_path):
    for seq, duration in enumerate(["1:00", "2:00"]):
        write_file(
            tmp_path / "fixes" / f"{seq}.parquet",
            "duration_fixes",
            [(seq, 1, duration)],
        )
        run("stream-fixes", warehouse=warehouse, input=tmp_path / "fixes")
    assert len(json.loads(run("compact", warehouse=warehouse))["obsolete"]) == 2
    assert "120000" in run(
        "sql", data=warehouse, statement="SELECT duration_ms FROM tracks"
    )


def test_refresh_loads_plays_applies_fixes_and_rebuilds_models(
    spark, run, data, warehouse, tmp_path
):
    write_file(
        tmp_path / "new.parquet",
        "staged_plays",
        [staged(1, "North", "Tide", PLAYED_AT + 1)],
    )
    inputs = {
        "input": tmp_path / "new.parquet",
        "fixes": f"{data}/duration_fixes.parquet",
    }
    models = Publication(spark, str(tmp_path / "out"))
    assert "60000" in run(
        "refresh", warehouse=warehouse, out=models.root, staged=True, **inputs
    )
    assert rows(models.read()["tracks"], "duration_ms") == [(60_000,)]
    assert models.obsolete_folders() == []


def test_reports_sort_by_play_count_or_date_descending(run, folder_of):
    events = [(n % 3 // 2, PLAYED_AT + n * 86_400) for n in range(90)]
    data_dir = folder_of(
        tracks=[track(0, name="Zed"), track(1, name="Abe")], scrobbles=plays(*events)
    )
    assert "Zed" in run("query", name="track_counts", data=data_dir).splitlines()[3]
    assert (
        "2024-07-29"
        in run("query", name="daily_scrobbles", data=data_dir).splitlines()[3]
    )


def test_track_page_prints_each_section(run, data):
    output = run("track-page", data=data, track_id=1, as_of="2024-05-02")
    assert "Wednesday" in output and "new entry" in output and "\nsimilar\n" in output


def test_check_exits_nonzero_on_data_quality_error(run, folder_of):
    with pytest.raises(SystemExit, match="1"):
        run("check", data=folder_of(scrobbles=plays((9, 1))))


def test_query_rejects_unsupported_parameter(run, data):
    with pytest.raises(SystemExit, match="all_tracks doesn't take: years"):
        run("query", name="all_tracks", data=data, years=2024)
