-- uses: complete_panel, staged_panel
SELECT *, staged_count - one_run_count AS difference
FROM (
    SELECT state, year, sex, unnest(['live_births', 'deaths']) AS measure,
        unnest([c.live_births, c.deaths]) AS one_run_count, unnest([s.live_births, s.deaths]) AS staged_count
    FROM complete_panel c JOIN staged_panel s USING (state, year, sex)
)
WHERE difference <> 0
