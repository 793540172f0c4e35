"""DuckDB reference queries for the training jobs that do not require a fitted model."""

from listenlab.features import MODEL_FEATURES
from listenlab.plans.inputs_sql import TRAINING_ROWS, render_for_each, random_bits

_SPLIT_ROWS = f"""
SELECT *, if(row_number() OVER (ORDER BY {random_bits("split", "listener_id", "track_artist")},
                                         listener_id, track_artist)
             <= count(*) OVER () * 82 // 100, 'train', 'test') AS split
FROM ({TRAINING_ROWS})"""

SPLIT = f"SELECT listener_id, track_artist, popularity, split FROM ({_SPLIT_ROWS})"

_Z_SCORE = """
({0} - avg({0}) FILTER (split = 'train') OVER ())
/ coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}"""

Z_SCORES = f"""
SELECT listener_id, track_artist, popularity, split, {render_for_each(_Z_SCORE, MODEL_FEATURES)}
FROM ({_SPLIT_ROWS})"""

BASELINE_REPORT = f"""
WITH judged AS (
    SELECT listener_id, popularity, (danceability > acousticness)::int AS prediction,
           unnest([0, 1]) AS class
    FROM ({TRAINING_ROWS})),
classes AS (
    SELECT listener_id, class::varchar AS scope, count(*) FILTER (popularity = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (popularity = class AND prediction = class) AS correct,
           if(predicted = 0, 0, correct / predicted) AS p,
           if(support = 0, 0, correct / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM judged GROUP BY listener_id, class HAVING support + predicted > 0),
scopes AS (
    FROM classes
    UNION ALL
    SELECT listener_id, 'macro', sum(support), sum(predicted), sum(correct), avg(p), avg(r), avg(f1)
    FROM classes GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'weighted', sum(support), sum(predicted), sum(correct),
           {render_for_each("sum({0} * support) / sum(support)", ("p", "r", "f1"))}
    FROM classes GROUP BY listener_id)
SELECT listener_id, scope, {render_for_each("{0}::bigint AS {0}", ("support", "predicted", "correct"))},
       p AS "precision", r AS recall, f1, sum(correct) OVER w / sum(support) OVER w AS accuracy
FROM scopes WINDOW w AS (PARTITION BY listener_id)"""
