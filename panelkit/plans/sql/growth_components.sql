-- uses: vital_years
SELECT a.state, a.year,
    ((b.population - a.population) * 1000)::DOUBLE AS population_change,
    CASE WHEN a.population > 0 THEN 100 * (b.population - a.population)::DOUBLE / a.population::DOUBLE END
        AS growth_percent,
    (a.births - a.deaths)::DOUBLE AS natural_increase,
    ((b.population - a.population) * 1000 - a.births + a.deaths)::DOUBLE AS net_migration
FROM vital_years a JOIN vital_years b ON b.state = a.state AND b.year = a.year + 1
