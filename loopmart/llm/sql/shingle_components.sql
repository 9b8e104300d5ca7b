-- Documents link if they share three quarters of their five-word shingles.
WITH RECURSIVE words AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS first_copy,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                     lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON reached_id = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id,
       IF(size IS NULL, doc_id, first_copy) AS copy_of
FROM words JOIN reached USING (doc_id) LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size, first_copy
