-- uses: source_rows
SELECT *, row_number() OVER (PARTITION BY state ORDER BY row_count DESC, spelling) = 1 AS is_usual
FROM (
    SELECT spelled.state AS spelling, state, count(*) AS row_count
    FROM source_rows
    WHERE state IS NOT NULL
    GROUP BY ALL
)
