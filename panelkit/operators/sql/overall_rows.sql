-- The rows that count toward figures.
-- uses: keyed_rows
SELECT * FROM keyed_rows WHERE age = 'overall' AND ethnicity = 'overall' AND value IS NOT NULL
