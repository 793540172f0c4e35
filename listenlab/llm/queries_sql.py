"""DuckDB equivalents of the corpus jobs expressible in SQL. Each table is a same-named view."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::double) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::bigint AS score
    FROM vectors AS q JOIN vectors AS d ON q.vec_id <> d.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""

TEXTS_WITHOUT_REPEATS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, word,
           size = 20
           AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS again
    FROM windows),
judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
