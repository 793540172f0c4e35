"""Audio feature names, in the column order used by tables and models."""

# Per-track scores from 0 to 1, provided by the music service.
AUDIO_SCORES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# The fields of an audio feature record.
TRACK_AUDIO_FEATURES = (*AUDIO_SCORES, "time_signature")

# Means over the bars, segments and tatums of an audio analysis.
ANALYSIS_MEANS = (
    "mean_bar_duration",
    "mean_pitches",
    "mean_max_loudness",
    "mean_timbre",
    "mean_tatums",
)

# Reports use all 13 features. Models exclude the time signature.
PROFILE_FEATURES = (*TRACK_AUDIO_FEATURES, *ANALYSIS_MEANS)
MODEL_FEATURES = (*AUDIO_SCORES, *ANALYSIS_MEANS)
