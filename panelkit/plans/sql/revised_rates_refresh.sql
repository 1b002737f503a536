-- uses: revised_headlines, vital_years
SELECT state, year, v.population::DOUBLE AS population, b.headline::DOUBLE AS live_births,
    d.headline::DOUBLE AS deaths,
    CASE WHEN v.population > 0 THEN b.headline::DOUBLE / v.population::DOUBLE END AS birth_rate,
    CASE WHEN v.population > 0 THEN d.headline::DOUBLE / v.population::DOUBLE END AS death_rate,
    (b.headline IS DISTINCT FROM v.births) OR (d.headline IS DISTINCT FROM v.deaths) AS is_changed
FROM vital_years v
LEFT JOIN (FROM revised_headlines WHERE source = 'births') b USING (state, year)
LEFT JOIN (FROM revised_headlines WHERE source = 'deaths') d USING (state, year)
