WITH copies AS (
    SELECT etl_batch_id, record, count(*) AS n
    FROM (SELECT etl_batch_id, list_value(*COLUMNS(* EXCLUDE etl_batch_id)) AS record FROM run_feed)
    GROUP BY ALL
),
sized AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY etl_batch_id) AS BIGINT) AS batch_rows FROM copies
),
shared AS (
    SELECT a.etl_batch_id AS earlier_batch_id, b.etl_batch_id AS later_batch_id,
        CAST(sum(least(a.n, b.n)) AS BIGINT) AS shared_rows,
        a.batch_rows AS earlier_rows, b.batch_rows AS later_rows
    FROM sized a JOIN sized b ON a.record = b.record AND a.etl_batch_id < b.etl_batch_id
    GROUP BY ALL
)
SELECT *, shared_rows = earlier_rows AND shared_rows = later_rows AS same_content FROM shared
