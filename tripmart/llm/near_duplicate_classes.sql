WITH RECURSIVE shingles AS (
    SELECT doc_id, unnest(runs) AS shingle, len(runs) AS size
    FROM (
        SELECT doc_id,
               list_distinct([
                   array_to_string(words[start:start + 4], ' ')
                   FOR start IN generate_series(1, greatest(len(words) - 4, 1))
               ]) AS runs
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
        WHERE len(words) > 0
    )
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS least FROM documents
    UNION
    SELECT other, least FROM reached JOIN links USING (doc_id) WHERE least < other
)
SELECT doc_id, min(least) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
