-- uses: headlines
SELECT state, year,
    (max(headline) FILTER (source = 'births'))::DOUBLE AS live_births,
    (max(headline) FILTER (source = 'deaths'))::DOUBLE AS deaths,
    live_births - deaths AS natural_increase
FROM headlines
WHERE source IN ('births', 'deaths')
GROUP BY state, year
