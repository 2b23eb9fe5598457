-- The staged rows within the incremental bound.
-- uses: dated_staged_rows
SELECT * FROM dated_staged_rows WHERE incident_dt >= DATE '2024-06-01'
