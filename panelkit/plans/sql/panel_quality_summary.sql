-- uses: grid, student_panel, complete_panel
SELECT panel, (SELECT count(*) FROM grid) AS expected_rows, count(sex) AS actual_rows,
    count(sex) < 300 AS below_minimum,
    count(*) FILTER (population = 0) AS zero_population_rows,
    count(*) FILTER (live_births = 0) AS zero_birth_rows,
    count(*) FILTER (deaths = 0) AS zero_death_rows
FROM (VALUES ('student_panel'), ('complete_panel')) panels(panel)
LEFT JOIN (
    SELECT 'student_panel' AS panel, * FROM student_panel
    UNION ALL BY NAME
    SELECT 'complete_panel' AS panel, * FROM complete_panel
) USING (panel)
GROUP BY panel
