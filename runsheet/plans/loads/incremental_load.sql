-- uses: recent_passing_rows as gold_rows, facts_with_members
SELECT * FROM facts_with_members
