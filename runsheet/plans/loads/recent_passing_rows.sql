-- The passing rows within the incremental bound, bound for the stored warehouse.
-- uses: passing_rows
SELECT * REPLACE (TRUE AS onto_stored) FROM passing_rows WHERE incident_dt >= DATE '2024-06-01'
