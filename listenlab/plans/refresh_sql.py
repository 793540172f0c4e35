"""DuckDB reference query for the periodic refresh job."""

from listenlab.plans.history_sql import UPDATED_HISTORY
from listenlab.plans.inputs_sql import (
    MODEL_INPUTS,
    select_plays,
    select_complete_rows,
    select_enriched,
    select_labels,
)
from listenlab.plans.lookups_sql import MERGED_GENRES, MERGED_PROFILES

_LABELS = select_labels(select_plays(UPDATED_HISTORY), 10, "listener_id")

UPDATED_TRAINING_SET = f"""
SELECT listener_id, track_artist, track_uri, genre, track_listen_count, popularity, {MODEL_INPUTS}
FROM ({select_complete_rows(select_enriched(_LABELS, MERGED_GENRES, MERGED_PROFILES))})"""
