"""DuckDB reference queries for the audio feature jobs."""

from listenlab.features import MODEL_FEATURES, PROFILE_FEATURES, AUDIO_SCORES
from listenlab.plans.enrichment_sql import ENRICHED_TRACKS
from listenlab.plans.inputs_sql import (
    AUDIO_PROFILES,
    FEATURE_TABLE,
    NAMED_PLAYS,
    TRAINING_ROWS,
    select_complete_rows,
    render_for_each,
)


def unpivot_features(
    source_sql: str, features: tuple[str, ...] = PROFILE_FEATURES
) -> str:
    """Build a query that unpivots the feature columns into ``feature`` and ``value`` rows."""
    return f"""
SELECT *, unnest([{render_for_each("'{0}'", features)}]) AS feature,
       unnest([{render_for_each("{0}::double", features)}]) AS value
FROM ({source_sql})"""


def feature_stats(
    source_sql: str,
    group_by: str = "",
    features: tuple[str, ...] = PROFILE_FEATURES,
    count: str = "tracks",
) -> str:
    """Build a query for the count, mean and sample standard deviation per group and feature."""
    group_key = f"{group_by}, feature" if group_by else "feature"
    return f"""
SELECT {group_key}, count(value) AS {count}, avg(value) AS mean,
       stddev_samp(value) * (min(value) < max(value))::int AS std
FROM ({unpivot_features(source_sql, features)}) GROUP BY {group_key}"""


def _min_max_scaled(
    source_sql: str, features: tuple[str, ...] = PROFILE_FEATURES, window: str = ""
) -> str:
    template = (
        "({0} - min({0}) OVER w) / nullif(max({0}) OVER w - min({0}) OVER w, 0) AS {0}"
    )
    return f"SELECT * REPLACE ({render_for_each(template, features)}) FROM ({source_sql}) WINDOW w AS ({window})"


NORMALIZED_FEATURES = _min_max_scaled(AUDIO_PROFILES)

FEATURE_PROFILE = feature_stats(_min_max_scaled(select_complete_rows(FEATURE_TABLE)))

PROFILE_BY_POPULARITY = feature_stats(
    _min_max_scaled(select_complete_rows(FEATURE_TABLE)), "popularity"
)

PROFILE_BY_GENRE = feature_stats(
    f"FROM ({ENRICHED_TRACKS}) WHERE genre IS NOT NULL", "genre"
)

PROFILE_BY_LISTENER = feature_stats(
    _min_max_scaled(TRAINING_ROWS, MODEL_FEATURES, "PARTITION BY listener_id"),
    "listener_id, popularity",
    MODEL_FEATURES,
)

CORRELATIONS = f"""
WITH cells AS ({unpivot_features(TRAINING_ROWS, (*MODEL_FEATURES, "popularity"))})
SELECT a.feature AS variable_a, b.feature AS variable_b, count(*) AS pairs,
       nullif(corr(a.value, b.value), 'nan'::double) AS correlation
FROM cells AS a JOIN cells AS b USING (listener_id, track_artist)
WHERE a.feature < b.feature GROUP BY ALL"""

TASTE_DRIFT = f"""
WITH years AS (
    SELECT listener_id, year, count(*) AS plays, {render_for_each("avg({0}) AS {0}", AUDIO_SCORES)}
    FROM ({NAMED_PLAYS}) JOIN ({AUDIO_PROFILES}) USING (track_uri)
    WHERE ts IS NOT NULL AND {render_for_each("{0} IS NOT NULL", AUDIO_SCORES, " AND ")}
    GROUP BY listener_id, year)
SELECT * REPLACE (if(drift < 1e-9, 0, drift) AS drift) FROM (
    SELECT *, lag(year) OVER w AS previous_year,
           sqrt({render_for_each("({0} - lag({0}) OVER w) ** 2", AUDIO_SCORES, " + ")}) AS drift
    FROM years WINDOW w AS (PARTITION BY listener_id ORDER BY year))"""
