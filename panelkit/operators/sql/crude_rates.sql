-- Births and deaths per 1000 persons.
-- uses: headlines
SELECT e.source, state, year, e.headline AS events, p.headline AS population,
    (e.headline * 1000000)::HUGEINT::DOUBLE / (p.headline * 1000000)::HUGEINT::DOUBLE AS rate
FROM headlines e JOIN headlines p USING (state, year)
WHERE e.source IN ('births', 'deaths') AND p.source = 'population' AND p.headline > 0
