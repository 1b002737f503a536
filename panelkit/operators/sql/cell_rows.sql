-- The cube rows that belong to a cell.
-- uses: keyed_rows
SELECT * FROM keyed_rows WHERE source <> 'students' AND age IS NOT NULL AND ethnicity IS NOT NULL
