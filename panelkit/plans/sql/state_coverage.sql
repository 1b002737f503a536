-- uses: source_rows
SELECT state,
    count(*) FILTER (source = 'population') AS population_rows,
    count(*) FILTER (source = 'births') AS birth_rows,
    count(*) FILTER (source = 'deaths') AS death_rows,
    count(*) FILTER (source = 'students') AS student_rows,
    CASE WHEN count(list_order) = 0 THEN 'not_targeted'
        WHEN count(DISTINCT source) = 0 THEN 'no_data'
        WHEN count(DISTINCT source) = 4 THEN 'complete'
        ELSE 'incomplete'
    END AS status
FROM (FROM source_rows WHERE state IS NOT NULL) FULL JOIN target_states USING (state)
GROUP BY state
