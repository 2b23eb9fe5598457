-- uses: dated_staged_rows as gold_rows, merged_providers
SELECT * FROM merged_providers
