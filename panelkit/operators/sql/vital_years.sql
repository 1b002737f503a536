-- Every population headline with the births and deaths headlines beside it.
-- uses: headlines
SELECT state, year,
    max(headline) FILTER (source = 'population') AS population,
    max(headline) FILTER (source = 'births') AS births,
    max(headline) FILTER (source = 'deaths') AS deaths
FROM headlines
GROUP BY ALL
HAVING population IS NOT NULL
