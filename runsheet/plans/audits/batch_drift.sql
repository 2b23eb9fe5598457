WITH cells AS (
    SELECT batch, column_name, lower(cell) AS cell
    FROM (
        SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_(dt|mins|key|id|at)')
        FROM (
            SELECT etl_batch_id AS batch, * FROM staged_runs
            UNION ALL BY NAME SELECT * FROM incident_facts
        )
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch)))
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
compared AS (
    SELECT etl_batch_id, column_name, cell, batch_rows,
        coalesce(sum(n) FILTER (batch IS NOT NULL), 0) AS in_batch,
        coalesce(sum(n) FILTER (batch IS NULL), 0) AS in_history
    FROM (SELECT etl_batch_id, count(*) AS batch_rows FROM staged_runs GROUP BY ALL)
    JOIN counted ON batch = etl_batch_id OR batch IS NULL
    GROUP BY ALL
)
SELECT etl_batch_id, column_name,
    sum(abs(in_batch / batch_rows - in_history / (SELECT count(*) FROM incident_facts))) / 2
        AS distance,
    count(*) FILTER (in_history = 0) AS unseen_values,
    CAST(coalesce(sum(in_batch) FILTER (in_history = 0), 0) AS BIGINT) AS unseen_rows
FROM compared
GROUP BY etl_batch_id, column_name
