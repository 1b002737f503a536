-- All headlines, rebuilt from the cubes after every cell has taken its latest revision.
-- uses: overall_rows, latest_revisions
SELECT source, state, year, coalesce(sum(value) FILTER (sex = 'Both'), sum(value)) AS headline
FROM (
    SELECT source, state, year, sex, value
    FROM overall_rows ANTI JOIN latest_revisions USING (source, state, district, year, sex, ethnicity)
    UNION ALL
    SELECT source, state, year, sex, amount FROM latest_revisions WHERE NOT withdrawn AND ethnicity = 'overall'
)
WHERE sex IN ('Male', 'Female', 'Both')
GROUP BY ALL
