-- Each document's size, and its shard and slot by where its middle falls among 40 equal parts.
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size FROM documents),
placed AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, CAST(shard AS INTEGER) AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
