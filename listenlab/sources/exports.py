"""Read and parse listening-history export files, each a single JSON array of play records.

Files come from the ``export_files`` table or from a directory. Both sources are loaded as rows
of ``file_id``, ``listener_id``, ``file_name`` and ``content`` before parsing.
"""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    forall,
    format_string,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from listenlab import schemas
from listenlab.functions.dates import parse_export_timestamp
from listenlab.functions.documents import parse_json_strict
from listenlab.functions.evaluation import with_pushdown_barrier
from listenlab.functions.literals import quoted
from listenlab.session import get_parallelism, clone_session
from listenlab.sources.filesystem import (
    list_empty_file_names,
    create_scratch_folder,
    qualify_path,
)
from listenlab.sources.tables import normalize_plays

# Exports also contain video history and notes. This pattern selects the audio history files.
AUDIO_FILE_PATTERN = "*Audio*.json"
# Canonical name of the track URI field, which each service names after itself.
URI_FIELD = "service_track_uri"
# By default a file stream ignores files over a week older than its newest file, which can
# include files that were just moved in.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_FILE_PREFIX_REGEX = r"^file(-?\d+)_listener(-?\d+)_"


def read_export_folder(
    spark: SparkSession, folder: str, pattern: str = AUDIO_FILE_PATTERN
) -> DataFrame:
    """Read one row per file in ``folder`` whose name matches ``pattern``.

    A ``file<id>_listener<id>_`` prefix provides the file and listener IDs. It is followed by the
    original file name, which may be percent-encoded. Files without the prefix, such as those of a
    personal export, are assigned to listener 0 and use a hash of the name as their file ID.
    """
    spark = _session_for_small_files(spark)
    files_df = _filter_by_file_name(
        spark.read.text(folder, wholetext=True), _decoded_file_name(), pattern
    )
    return files_df.union(list_empty_exports(spark, folder, pattern))


def list_empty_exports(
    spark: SparkSession, folder: str, pattern: str = AUDIO_FILE_PATTERN
) -> DataFrame:
    """Return ``read_export_folder`` rows for zero-byte files, which Spark's readers skip."""
    file_names = lit(list_empty_file_names(spark, folder)).cast("array<string>")
    files_df = spark.range(1, numPartitions=1).select(
        explode(file_names), lit("").alias("value")
    )
    return _filter_by_file_name(files_df, col("col"), pattern)


def stream_export_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = AUDIO_FILE_PATTERN,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream the rows of ``read_export_folder``, emitting each file once.

    Zero-byte files are not included; see ``list_empty_exports``.
    """
    reader = _session_for_small_files(spark).readStream
    reader = reader.options(maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT)
    return _filter_by_file_name(
        reader.text(folder, wholetext=True), _decoded_file_name(), pattern
    )


def _session_for_small_files(spark: SparkSession) -> SparkSession:
    """Clone the session with settings tuned for many small files.

    By default a task reads at most 32 files, and a stream lists each file in its own task.
    """
    overrides = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
    }
    return clone_session(spark, overrides)


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _decoded_file_name() -> Column:
    return _url_decode(col("_metadata.file_name"))


def _filter_by_file_name(files_df: DataFrame, name: Column, pattern: str) -> DataFrame:
    """Parse the IDs and original name from each file name, and keep files matching ``pattern``.

    Spark pushes the filter down to the file listing, so other files are never opened.
    """
    file_id, listener_id = (
        regexp_extract(name, _FILE_PREFIX_REGEX, group).try_cast("bigint")
        for group in (1, 2)
    )
    original_name = when(
        file_id.isNotNull(), _url_decode(regexp_replace(name, _FILE_PREFIX_REGEX, ""))
    )
    return files_df.select(
        coalesce(file_id, xxhash64(name)).alias("file_id"),
        coalesce(listener_id, lit(0)).alias("listener_id"),
        original_name.otherwise(name).alias("file_name"),
        col("value").alias("content"),
    ).filter(name_matches(pattern))


def unpack_exports(files_df: DataFrame, folder: str | None = None) -> str:
    """Write each ``export_files`` row as a file in ``folder`` and return the directory path.

    Defaults to a new scratch directory. Tasks write directly to shared storage. Writes are atomic
    and existing files are skipped, so tasks can safely fail or run twice.
    """
    spark = files_df.sparkSession
    folder = folder or create_scratch_folder(spark)
    uri = re.sub(r"^s3[an]:", "s3:", qualify_path(spark, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                path = f"{root}/{name}"
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                if fs.get_file_info(path).is_file:
                    continue
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer() or b"")
                fs.move(temp_path, path)
            yield batch.select(["name"])

    name = format_string(
        "file%d_listener%d_%s", "file_id", "listener_id", _url_encode("file_name")
    )
    written_df = files_df.select(name.alias("name"), "content").mapInArrow(
        write_files, "name string"
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def _url_encode(col_name: str) -> Column:
    """Percent-encode characters that a file system might reject in a file name."""
    encoded = replace(url_encode(col_name), lit("+"), lit(" "))
    return replace(encoded, lit("*"), lit("%2A"))


def name_matches(pattern: str = AUDIO_FILE_PATTERN) -> Column:
    """Return whether ``file_name`` matches a glob pattern with ``*`` and ``?`` wildcards."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern)
    return col("file_name").like(escaped.replace("*", "%").replace("?", "_"))


def parse_exports(
    files_df: DataFrame, uri_field: str = URI_FIELD, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each file into ``records``, which is null unless the file is one complete JSON array.

    The track URI is read from ``uri_field``. Undeclared fields listed in ``extra_fields`` are
    kept as strings.
    """

    def build_schema(uri_field_name: str) -> str:
        base_schema = schemas.EXPORT_RECORD.replace(URI_FIELD, quoted(uri_field_name))
        return f"array<struct<{schemas.add_string_fields(base_schema, extra_fields)}>>"

    records = parse_json_strict("content", build_schema(uri_field)).cast(
        build_schema(URI_FIELD)
    )
    return files_df.withColumn("records", with_pushdown_barrier(records))


def drop_parsed_content(parsed_df: DataFrame) -> DataFrame:
    """Set ``content`` to null for successfully parsed files, making the rows cheap to cache."""
    return parsed_df.withColumn(
        "content", when(col("records").isNull(), col("content"))
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their raw content."""
    unreadable_df = parsed_df.filter(col("records").isNull())
    return unreadable_df.select("file_id", "listener_id", "file_name", "content")


def get_files_without_uri(parsed_df: DataFrame) -> DataFrame:
    """Return the files that have records with a track name, none of which has a URI.

    This usually means the export uses a different name for the URI field.
    """
    track_records = F.filter(
        "records", lambda record: record["master_metadata_track_name"].isNotNull()
    )
    all_uris_null = (size(track_records) > 0) & forall(
        track_records, lambda record: record[URI_FIELD].isNull()
    )
    return parsed_df.filter(all_uris_null).select("file_id", "listener_id", "file_name")


def with_other_fields(parsed_df: DataFrame, uri_field: str = URI_FIELD) -> DataFrame:
    """Add an ``other_fields`` map of non-null undeclared fields to each element of ``records``.

    Non-string values are kept as JSON. For duplicate keys in a record, the last value is used.
    """
    declared_fields = StructType.fromDDL(
        schemas.EXPORT_RECORD.replace(URI_FIELD, quoted(uri_field))
    ).names

    def add_other_fields(record: Column, fields: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            position_from_end = array_position(reverse(map_keys(fields)), entry["key"])
            is_last = index + position_from_end == size(fields)
            return (
                ~entry["key"].isin(declared_fields)
                & is_last
                & entry["value"].isNotNull()
            )

        other_fields = map_from_entries(F.filter(map_entries(fields), should_keep))
        return record.withField("other_fields", other_fields)

    all_fields = parse_json_strict("content", "array<map<string, string>>")
    return parsed_df.withColumn(
        "records", zip_with("records", all_fields, add_other_fields)
    )


def exported_plays(parsed_df: DataFrame) -> DataFrame:
    """Return one play per record with a track name, in the ``normalize_plays`` schema.

    ``record_index`` is the record's position in its file. ``play_seq`` orders plays by file and
    then by position. Invalid timestamps become null.
    """
    source_file = col("file_name").alias("source_file")
    records_df = parsed_df.select(
        "*", posexplode("records").alias("record_index", "record")
    )
    records_df = records_df.select(
        "file_id", "record_index", "listener_id", source_file, "record.*"
    )
    typed_df = records_df.withColumns(
        {
            "ts": parse_export_timestamp(col("ts")),
            "play_seq": struct("file_id", "record_index"),
        }
    )
    return normalize_plays(typed_df).filter(col("track_name").isNotNull())
