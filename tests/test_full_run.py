import pytest

from listenlab import cli
from listenlab.models.ensemble import Ensemble
from listenlab.operators.playlists import PlaylistRequest
from listenlab.plans import playlists
from listenlab.plans.enrichment import read_enriched_tracks
from listenlab.plans.full_run import history_to_playlist
from listenlab.sources import filesystem
from tests.support import SMALL_MODEL, assert_rows_equal, records, collect_tuples

OUTPUTS = [
    "unreadable_files",
    "failed_lookups",
    "enriched_tracks",
    "leaderboards",
    "feature_profile",
    "feature_profile_by_popularity",
    "history_model",
    "model_confusion",
    "model_report",
    "playlist",
]


def test_interrupted_run_resumes_and_produces_same_playlist(
    spark, data_dir, workspace, monkeypatch
):
    def run_pipeline(output_dir, **options):
        return history_to_playlist(
            spark, data_dir, output_dir=output_dir, settings=SMALL_MODEL, **options
        )

    original_write_text = filesystem.write_text
    for stage in ("history_model", "playlist"):

        def fail_on_completion_marker(session, path, text="", stage=stage):
            if f"/{stage}/" in path and path.endswith("_COMPLETE"):
                raise InterruptedError
            original_write_text(session, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "write_text", fail_on_completion_marker)
            run_pipeline(workspace.root)
        assert not workspace.output(stage).exists()

    resumed_df = run_pipeline(workspace.root)
    assert_rows_equal(resumed_df, collect_tuples(run_pipeline(None)))
    assert [len(workspace.output(name).versions()) for name in OUTPUTS] == [1] * len(
        OUTPUTS
    )
    assert Ensemble.load(spark, workspace.output("history_model").latest()).classes == [
        0,
        1,
    ]

    songs = records(resumed_df.orderBy("position"))
    scores = [song["score"] for song in songs]
    assert (
        len(songs) == 10 and scores == sorted(scores, reverse=True) and scores[-1] > 0.5
    )
    complete_row_count = read_enriched_tracks(workspace).dropna().count()
    assert {song["training_rows"] for song in songs} == {complete_row_count * 82 // 100}

    with pytest.raises(ValueError, match="holds a different run"):
        run_pipeline(workspace.root, top_n=5)


def test_cli_runs_job_and_saves_result(spark, data_dir, workspace, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["label_popularity", data_dir, "--top-n", "3", "--output-dir", workspace.root]
    )
    assert workspace.read("results/label_popularity").count() == 6


def test_cli_populates_settings_objects_from_options(spark, monkeypatch, capsys):
    captured_kwargs = {}

    def job(spark, data_dir, *, playlist=playlists.DEFAULT_PLAYLIST, layers=(1,)):
        """Record the arguments."""
        captured_kwargs.update(playlist=playlist, layers=layers)
        return spark.range(1)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(cli, "jobs", lambda: {"job": job})
    cli.main(
        [
            "job",
            "folder",
            "--genre",
            "",
            "--market",
            "DE",
            "--tag-new",
            "--layers",
            "8",
            "4",
        ]
    )
    assert captured_kwargs == {
        "playlist": PlaylistRequest(market="DE", tag_new=True),
        "layers": [8, 4],
    }
    assert "id" in capsys.readouterr().out


@pytest.mark.parametrize("name", cli.jobs())
def test_cli_prints_help_for_every_job(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--output-dir" in capsys.readouterr().out
