-- Each document's size beside its source's size and target. The excess over the limits is reshared again and again.
-- uses: document_words
WITH RECURSIVE sources AS (
    SELECT
        source,
        sum(len(words))::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM document_words
    GROUP BY source
), levels(pass, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT
        pass + 1,
        (
            SELECT sum(source_size * IF(weight * level > 2 * source_size, -0.5, 1.5))::DOUBLE
                   / sum(weight) FILTER (weight * level <= 2 * source_size)
            FROM sources
        )
    FROM levels
    WHERE pass <= (SELECT count(*) FROM sources)
)
SELECT
    doc_id, len(words) AS size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM document_words
JOIN sources ON sources.source IS NOT DISTINCT FROM document_words.source
