-- uses: grand_totals
SELECT p.state, p.year, p.value::DOUBLE AS population, b.value::DOUBLE AS live_births, d.value::DOUBLE AS deaths,
    live_births / nullif(population, 0) * 1000 AS birth_rate,
    deaths / nullif(population, 0) * 1000 AS death_rate,
    (b.value - d.value)::DOUBLE AS natural_increase
FROM grand_totals p
LEFT JOIN grand_totals b ON b.source = 'births' AND b.state = p.state AND b.year = p.year
LEFT JOIN grand_totals d ON d.source = 'deaths' AND d.state = p.state AND d.year = p.year
WHERE p.source = 'population'
