-- uses: valid_rows
SELECT * FROM valid_rows
