-- The finest cells of the cubes, and the facts by which they add up to the headlines.
-- uses: cell_rows, headlines
WITH details AS (
    SELECT source, state, district, year, sex, age, ethnicity, sum(value) AS amount
    FROM cell_rows
    WHERE value IS NOT NULL AND sex IN ('Male', 'Female') AND ethnicity <> 'overall'
        AND (age <> 'overall' OR source <> 'population')
    GROUP BY ALL
), covered AS (
    SELECT source, state, year, sum(amount) AS detail FROM details GROUP BY ALL
)
SELECT * REPLACE (amount::DOUBLE AS amount) FROM details
UNION ALL
SELECT source, state, '', year, 'Unallocated', 'Unallocated', 'Unallocated', (headline - coalesce(detail, 0))::DOUBLE
FROM headlines LEFT JOIN covered USING (source, state, year)
WHERE source <> 'students' AND headline <> coalesce(detail, 0)
