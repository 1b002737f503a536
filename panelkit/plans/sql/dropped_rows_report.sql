-- uses: source_rows
SELECT source,
    CASE WHEN state IS NULL THEN 'no_state'
        WHEN year IS NULL THEN 'no_year'
        WHEN sex IS NULL THEN 'no_sex'
        WHEN state NOT IN (SELECT state FROM target_states) THEN 'other_state'
        WHEN year NOT BETWEEN 2000 AND 2019 THEN 'other_year'
        WHEN sex = 'Both' THEN 'both_sexes'
        WHEN sex NOT IN ('Male', 'Female') THEN 'other_sex'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count, coalesce(sum(value), 0)::DOUBLE AS total
FROM source_rows
GROUP BY source, outcome
