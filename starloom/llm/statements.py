"""Reference DuckDB SQL for selected queries, run over table views, for documentation and tests."""

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, text, regexp_extract_all(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward
    ) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sized AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sized x ON x.doc_id = a JOIN sized y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, component_id,
    if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY text)) AS class_id
FROM documents JOIN sized USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[place:place + 9], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded WHERE NOT is_item
), onward AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM placed
), runs AS (
    SELECT id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM onward, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + size)) AS word
        FROM runs JOIN windows USING (phrase, size)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""
