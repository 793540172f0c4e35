"""Read the input tables of a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listenlab import schemas
from listenlab.functions.dates import utc_year
from listenlab.functions.tracks import track_id, track_key
from listenlab.sources import filesystem
from listenlab.sources.outputs import VersionedOutput

# Maps the export format's track identifier fields to the library's column names.
_COLUMN_ALIASES = {
    "master_metadata_track_name": "track_name",
    "master_metadata_album_artist_name": "artist_name",
    "service_track_uri": "uri",
}


def normalize_plays(records_df: DataFrame) -> DataFrame:
    """Normalize batch or streaming play records to the schema that all operators expect.

    Renames the export fields to ``track_name``, ``artist_name`` and ``uri``, and derives the track
    key ``track_artist``, the bare track ID ``track_uri`` and the UTC ``year`` of the play.
    """
    return records_df.withColumnsRenamed(_COLUMN_ALIASES).withColumns(
        {
            "year": utc_year("ts"),
            "track_artist": track_key("track_name", "artist_name"),
            "track_uri": track_id("uri"),
        }
    )


def to_play_history(plays_df: DataFrame) -> DataFrame:
    """Invert ``normalize_plays``: drop the derived columns and restore the export field names."""
    export_names = {
        alias: export_name for export_name, alias in _COLUMN_ALIASES.items()
    }
    return plays_df.drop("year", "track_artist", "track_uri").withColumnsRenamed(
        export_names
    )


def get_read_options(path: str) -> dict[str, str]:
    """Return the options for batch or streaming reads of the table at ``path``."""
    if path.endswith(".json"):
        return {"format": "json", "timeZone": "UTC", "mode": "FAILFAST"}
    return {"format": "parquet"}


@dataclass(frozen=True)
class TableReader:
    """Reader for the tables in ``schemas.TABLES``, each stored as a file or a directory of files.

    A table is read from Parquet at ``<name>.parquet``, falling back to JSON Lines at
    ``<name>.json``. A version published to ``updates_dir`` or ``data_dir`` takes precedence.
    """

    spark: SparkSession
    data_dir: str
    updates_dir: str | None = None

    def _find(self, name: str) -> list[str]:
        for base_dir in filter(None, (self.updates_dir, self.data_dir)):
            if (output := VersionedOutput(self.spark, f"{base_dir}/{name}")).exists():
                return output.parts()
        for path in (f"{self.data_dir}/{name}.parquet", f"{self.data_dir}/{name}.json"):
            if filesystem.exists(self.spark, path):
                return [path]
        return []

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(self._find(name))

    def paths(self, name: str) -> list[str]:
        """Return the table's base path, followed by one path per append."""
        if paths := self._find(name):
            return paths
        raise FileNotFoundError(
            f"{self.data_dir} has neither {name}.parquet nor {name}.json"
        )

    def stamps(self, *names: str) -> dict[str, str | None]:
        """Return a change-detection fingerprint per table or subdirectory, or None if missing."""

        def get_fingerprint(name: str) -> str | None:
            path = (self._find(name) or [f"{self.data_dir}/{name}"])[-1]
            path_exists = filesystem.exists(self.spark, path)
            return (
                filesystem.get_path_fingerprint(self.spark, path)
                if path_exists
                else None
            )

        return {name: get_fingerprint(name) for name in names}

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with its declared schema, or with a wider ``schema`` if provided."""
        paths = self.paths(name)
        reader = self.spark.read.schema(schema or schemas.TABLES[name])
        return reader.load(paths, **get_read_options(paths[0]))

    def plays(self) -> DataFrame:
        """Read the play history and apply ``normalize_plays``."""
        return normalize_plays(self.read("play_history"))
