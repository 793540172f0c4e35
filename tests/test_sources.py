import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from listenlab.sources import exports, filesystem
from listenlab.sources.csv_files import read_csv, write_csv
from listenlab.sources.outputs import Workspace
from listenlab.sources.tables import TableReader
from tests.support import assert_rows_equal, make_df, table, collect_tuples, utc

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " outer spaces ",
    "NA",
    "null",
    'say "hi", ok',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "ends in return\r",
    "#hash",
    "\t",
    "nul\x00byte",
    "\N{BYTE ORDER MARK}mark",
    "ヴェ 🌙 é",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text('a ,"\\\n\r\t#é'), min_size=50, max_size=100))
@example(EDGE_CASE_TEXTS)
def test_csv_round_trips_arbitrary_strings(spark, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = make_df(spark, "first string, place int, last string", rows)
    assert_rows_equal(Workspace.open(spark).publish_csv("texts", df), rows)


def test_csv_round_trips_non_string_types_and_nulls(spark, workspace):
    rows = [
        (0.1 + 0.2, utc(2023, 12, 31, 23, 59, 59), False, 2023),
        (None, None, None, 2024),
    ]
    df = make_df(spark, "x double, ts timestamp, flag boolean, year int", rows)
    assert set(collect_tuples(workspace.publish_csv("typed", df, ["year"]))) == set(
        rows
    )


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    write_csv(make_df(spark, "a int, b int", [(1, 2)]), str(tmp_path / "csv"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "csv"), "b int, a int").collect()


def test_publish_can_overwrite_the_output_it_reads_from(spark, workspace):
    published_df = workspace.publish("numbers", spark.range(3))
    workspace.publish("numbers", published_df.filter("id > 0"))
    assert_rows_equal(workspace.read("numbers"), [(1,), (2,)])


def test_failed_write_leaves_output_unchanged(spark, workspace):
    workspace.publish("numbers", spark.range(1))
    with pytest.raises(InterruptedError), workspace.output(
        "numbers"
    ).new_version() as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise InterruptedError
    assert_rows_equal(workspace.read("numbers"), [(0,)])


def test_publish_preserves_unrelated_files(spark, workspace):
    unrelated_file = Path(workspace.output("numbers").path) / "note.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    assert workspace.report("numbers", spark.range(2)) == 2
    assert workspace.report("numbers", spark.range(2).filter("id > 5")) == 0
    assert unrelated_file.read_text() == "keep me"


def test_reading_unpublished_output_raises(workspace):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        workspace.read("absent")


def test_scratch_tables_are_written_to_application_folder(spark):
    files = filesystem.materialize(spark.range(1)).inputFiles()
    assert files and all(
        filesystem.get_application_folder(spark) in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return filesystem.materialize(spark.range(1)).inputFiles()[0]

    unscoped_file = write_scratch_file()
    with filesystem.scratch_scope():
        scoped_file = write_scratch_file()
    files = unscoped_file, scoped_file, write_scratch_file()
    assert [filesystem.exists(spark, file) for file in files] == [True, False, True]


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert (
        filesystem.get_application_folder(configured_session)
        == "hdfs:///shared/listenlab/app"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        filesystem.get_application_folder(make_cluster_session({}))


def test_table_reader_supports_json_lines(spark, tmp_path):
    hit = {"artist_name": "A", "hit_rank": 0, "genres": ["pop"]}
    hit["fetched_at"] = "2024-01-01T00:00:00Z"
    (tmp_path / "artist_hits.json").write_text(json.dumps(hit))
    reader = TableReader(spark, str(tmp_path))
    assert_rows_equal(reader.read("artist_hits"), [("A", 0, None, ["pop"], utc(2024))])
    with pytest.raises(FileNotFoundError, match="play_history"):
        reader.plays()


def test_published_version_takes_precedence_over_source_table(spark, tmp_path):
    (tmp_path / "artist_hits.json").write_text(json.dumps({"artist_name": "A"}))
    reader = TableReader(spark, str(tmp_path))
    updated_df = reader.read("artist_hits").union(
        table(spark, "artist_hits", [{"artist_name": "B"}])
    )
    Workspace.open(spark, str(tmp_path)).publish("artist_hits", updated_df)
    assert_rows_equal(
        reader.read("artist_hits").select("artist_name"), [("A",), ("B",)]
    )


def export(*plays):
    return json.dumps(
        [{"master_metadata_track_name": name, "ts": ts} for name, ts in plays]
    )


def test_unpacked_exports_parse_the_same_as_source_table(spark):
    # Synthetic export files, some intentionally malformed.
    file_rows = [
        (
            1,
            7,
            "My Audio (1).json",
            None,
            export((None, None), ("é\n", "junk"), ("", None)),
        ),
        (2, 7, "My Audio (1).json", None, ""),
        (3, -8, "_Audio: 100% ü+.json", None, export(("b", "2024-01-01T00:00:00Z"))),
        (4, 8, "audio.json", None, export(("wrong case", None))),
        (5, 8, "Audio.json.bak", None, export(("wrong ending", None))),
        (6, 8, "Audio.json", None, export(("cut off", None))[:-1]),
    ]
    files_df = table(spark, "export_files", file_rows)
    unpacked_df = exports.read_export_folder(spark, exports.unpack_exports(files_df))
    for source_df in (files_df.filter(exports.name_matches()), unpacked_df):
        parsed_df = exports.parse_exports(source_df)
        plays_df = exports.exported_plays(parsed_df)
        assert_rows_equal(
            plays_df.select(
                "file_id", "record_index", "listener_id", "track_name", "year"
            ),
            [(1, 1, 7, "é\n", None), (1, 2, 7, "", None), (3, 0, -8, "b", 2024)],
        )
        assert_rows_equal(
            exports.unreadable_files(parsed_df).select("file_id"), [(2,), (6,)]
        )


def test_appended_rows_are_retained_until_output_is_overwritten(spark, workspace):
    workspace.publish("numbers", spark.range(9))
    workspace.publish("numbers", spark.range(1))
    for number in (1, 2):
        workspace.append("numbers", spark.range(number, number + 1))
    assert_rows_equal(workspace.read("numbers"), [(0,), (1,), (2,)])
    assert_rows_equal(
        workspace.publish("numbers", spark.range(1)),
        collect_tuples(workspace.read("numbers")),
    )


def test_only_scratch_tables_can_be_discarded(spark, workspace):
    scratch_df = filesystem.materialize(spark.range(1))
    file = scratch_df.inputFiles()[0]
    assert_rows_equal(
        filesystem.replace_checkpoint(
            scratch_df, scratch_df.selectExpr("id + 1 AS id")
        ),
        [(1,)],
    )
    assert not filesystem.exists(spark, file)
    with pytest.raises(KeyError):
        filesystem.discard(workspace.publish("numbers", spark.range(1)))
