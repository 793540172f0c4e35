"""Test that updates avoid redundant reads. All input data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from listenlab.plans import refresh
from listenlab.plans.inputs import Inputs
from listenlab.plans.progress import IncrementalUpdate
from tests.support import get_physical_plan, play, table, collect_tuples
from tests.worked_tables import (
    TABLES,
    append_rows,
    write_export_file,
    make_play,
    make_export_record,
    write_example_tables,
)

EDGE_CASE_HISTORIES = {
    "empty": [],
    "unnumbered": [make_play("a", 1, 2023)],
    "repeated and null": [
        *[make_play("b", 1, 2023, play_seq=-7)] * 2,
        make_play("c", None, 2023, play_seq=-9),
        play(None, None, play_seq=-5),
    ],
}


@pytest.fixture
def reads(spark, monkeypatch):
    """Return a function counting the actions so far whose input paths contain a substring."""
    action_inputs = []

    def spy_on(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            action_inputs.append(" ".join(get_df(self).inputFiles()))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for name in ("collect", "count", "isEmpty"):
        spy_on(type(spark.range(0)), name, lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda substring: sum(substring in paths for paths in action_inputs)


def test_initial_refresh_reads_published_history_once(
    spark, tmp_path, workspace, reads
):
    input_dir = write_example_tables(spark, tmp_path)
    write_export_file(
        tmp_path, "file1_listener2_Audio.json", [make_export_record("a", 1)]
    )
    refresh.refresh_training_set(spark, input_dir, output_dir=workspace.root)
    assert reads("/out/play_history/") == 1


@pytest.mark.parametrize("size", [0, 5])
def test_report_returns_row_count_without_rereading_output(
    spark, workspace, reads, size
):
    df = spark.range(10).filter(f"id < {size}").selectExpr("nullif(id % 2, 0) AS odd")
    assert workspace.report("odd_rows", df) == size
    assert workspace.report("odd_rows", df.distinct()) == min(size, 2)
    assert workspace.report("odd_rows", df.limit(0)) == 0
    assert reads("/odd_rows/") == 0


def test_incremental_filter_is_pushed_down_to_scan(spark, tmp_path, workspace):
    append_rows(
        spark,
        tmp_path,
        "play_history",
        [play("a", play_seq=seq) for seq in (1, 2, 3, None)],
    )
    plays_df = Inputs(spark, str(tmp_path)).plays()
    output = workspace.output("labels")
    output.add_notes(
        **IncrementalUpdate.of(
            output, plays_df.filter("play_seq <= 2"), {"state": "first"}
        ).notes
    )
    new_plays_df = plays_df.filter(
        IncrementalUpdate.of(output, plays_df, {"state": "second"}).is_new
    )
    assert set(collect_tuples(new_plays_df, "play_seq")) == {(3,), (None,)}
    assert "GreaterThan(play_seq,2)" in get_physical_plan(new_plays_df)


@pytest.mark.parametrize(
    "stored", EDGE_CASE_HISTORIES.values(), ids=EDGE_CASE_HISTORIES
)
def test_label_metadata_records_row_count_and_max_seq_for_edge_cases(
    spark, tmp_path, workspace, stored
):
    for name, rows in (TABLES | {"play_history": stored}).items():
        append_rows(spark, tmp_path, name, rows)
    for file_id, batch in enumerate(
        [
            [],
            [
                make_export_record("a", 1),
                make_export_record("a", 1),
                make_export_record("b", 2),
            ],
        ]
    ):
        write_export_file(tmp_path, f"file{file_id}_listener1_Audio.json", batch)
        refresh.refresh_training_set(spark, str(tmp_path), output_dir=workspace.root)
        metadata = workspace.output("training_labels").notes()
        history_stats_df = workspace.read("play_history").selectExpr(
            "count(*)", "max(play_seq)"
        )
        assert [(metadata["plays"], metadata["last_seq"])] == collect_tuples(
            history_stats_df
        )
    assert metadata["plays"] == len(stored) + 2
