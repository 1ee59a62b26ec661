-- What is left of each document without the 35-word windows that occur twice.
-- uses: document_words
WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM document_words)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents)
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
