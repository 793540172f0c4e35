"""Input tables and derived views shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.models.splitting import TRAIN_FRACTION, train_test_split
from listenlab.operators import enrichment, popularity
from listenlab.operators.joins import build_key_filter
from listenlab.session import run_concurrently
from listenlab.sources import exports, filesystem
from listenlab.sources.exports import AUDIO_FILE_PATTERN, URI_FIELD
from listenlab.sources.filesystem import materialize
from listenlab.sources.outputs import Workspace
from listenlab.sources.tables import TableReader

# Tracks to label per class (top and bottom): over the full history, and per listener, file or year.
OVERALL_TOP_N = 250
GROUP_TOP_N = 10

LISTENER_KEY = ("listener_id",)
LISTENER_YEAR_KEY = ("listener_id", "year")
LISTENER_TRACK_KEY = ("listener_id", "track_artist")

# Export files are stored either in a subdirectory or in a table.
EXPORT_SOURCES = ("exports", "export_files")
LOOKUP_TABLES = ("artist_hits", "audio_features", "audio_analysis")
TRAINING_TABLES = ("play_history", *LOOKUP_TABLES)


class Inputs(TableReader):
    """Reader for the tables in a data directory and the views commonly derived from them."""

    def genres(self) -> DataFrame:
        """Return the primary genre of each artist in the search results."""
        return enrichment.get_artist_genres(self.read("artist_hits"))

    def profiles(self) -> DataFrame:
        """Return the 13 audio features for each track ID."""
        return enrichment.build_audio_profiles(
            self.read("audio_features"), self.read("audio_analysis")
        )

    def candidates(self) -> DataFrame:
        """Return the catalog tracks that a model can score."""
        return enrichment.get_scorable_tracks(
            self.read("music_catalog"), self.profiles()
        )

    def enrich(self, tracks: DataFrame) -> DataFrame:
        """Add genre and audio features to tracks."""
        return enrichment.enrich_tracks(tracks, self.genres(), self.profiles())

    def enrich_few(self, tracks: DataFrame, at_most: int) -> DataFrame:
        """Enrich up to ``at_most`` tracks, pre-filtering the audio tables to avoid a full shuffle."""
        tracks = materialize(enrichment.with_track_id(tracks))
        key_filter = build_key_filter(tracks.select("track_uri"), at_most)
        audio_tables = (
            key_filter(self.read(name)) for name in ("audio_features", "audio_analysis")
        )
        return enrichment.enrich_tracks(
            tracks, self.genres(), enrichment.build_audio_profiles(*audio_tables)
        )

    def enriched_labels(
        self, top_n: int = GROUP_TOP_N, by: Sequence[str] = LISTENER_KEY
    ) -> DataFrame:
        """Return each group's most and least played tracks with genre and audio features."""
        return self.enrich(popularity.label_plays(self.plays(), top_n, by))

    def training_rows(
        self, top_n: int = GROUP_TOP_N, by: Sequence[str] = LISTENER_KEY
    ) -> DataFrame:
        """Return the ``enriched_labels`` rows that have no nulls."""
        return enrichment.drop_incomplete_rows(self.enriched_labels(top_n, by))

    def split_training_rows(
        self, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return the per-listener ``training_rows``, each assigned to ``train`` or ``test``."""
        return train_test_split(
            materialize(self.training_rows()), LISTENER_TRACK_KEY, train_share, seed
        )

    def export_folder(
        self, unpack_to: str | None = None, pattern: str = AUDIO_FILE_PATTERN
    ) -> str:
        """Return the ``exports`` path or, if absent, a directory of unpacked ``export_files``."""
        if self._has_export_folder():
            return f"{self.data_dir}/exports"
        return exports.unpack_exports(self.deliveries(pattern), unpack_to)

    def _has_export_folder(self) -> bool:
        return filesystem.exists(self.spark, f"{self.data_dir}/exports")

    def deliveries(self, pattern: str = AUDIO_FILE_PATTERN) -> DataFrame:
        """Read matching files from ``exports``, falling back to the ``export_files`` table."""
        if self._has_export_folder():
            return self.export_files(pattern)
        return self.read("export_files").filter(exports.name_matches(pattern))

    def export_files(self, pattern: str = AUDIO_FILE_PATTERN) -> DataFrame:
        """Read the files matching ``pattern`` from ``export_folder``."""
        return exports.read_export_folder(
            self.spark, self.export_folder(None, pattern), pattern
        )

    def exported_plays(
        self,
        workspace: Workspace,
        pattern: str = AUDIO_FILE_PATTERN,
        uri_field: str = URI_FIELD,
        extra_fields: Sequence[str] = (),
    ) -> DataFrame:
        """Parse plays with a track name from ``export_files`` and report invalid files."""
        parsed = exports.parse_exports(
            self.export_files(pattern), uri_field, extra_fields
        )
        return validate_exported_plays(parsed, workspace)

    def delivered_plays(
        self, workspace: Workspace, uri_field: str = URI_FIELD
    ) -> DataFrame:
        """Parse plays with a track name from ``deliveries`` and report invalid files."""
        return validate_exported_plays(
            exports.parse_exports(self.deliveries(), uri_field), workspace
        )


def validate_exported_plays(parsed: DataFrame, workspace: Workspace) -> DataFrame:
    """Report files that are unreadable or have no URIs, and return the plays with a track name."""
    parsed = materialize(exports.drop_parsed_content(parsed), workspace.spark)
    run_concurrently(
        workspace.spark,
        lambda: workspace.report("unreadable_files", exports.unreadable_files(parsed)),
        lambda: workspace.report(
            "files_without_uri", exports.get_files_without_uri(parsed)
        ),
    )
    return exports.exported_plays(parsed)
