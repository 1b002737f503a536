-- uses: source_rows
SELECT source, spelled.sex AS spelling, sex, sex IN ('Male', 'Female', 'Both') AS is_known,
    count(*) AS row_count, coalesce(sum(value), 0)::DOUBLE AS total
FROM source_rows
WHERE sex IS NOT NULL
GROUP BY ALL
