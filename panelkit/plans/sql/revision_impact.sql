-- uses: headlines, revised_headlines
SELECT source, year, count(*) FILTER (a.headline IS DISTINCT FROM b.headline) AS states_changed,
    sum(coalesce(a.headline, 0))::DOUBLE AS first_published,
    sum(coalesce(b.headline, 0) - coalesce(a.headline, 0))::DOUBLE AS net_change,
    sum(abs(coalesce(b.headline, 0) - coalesce(a.headline, 0)))::DOUBLE AS gross_change
FROM headlines a FULL JOIN revised_headlines b USING (source, state, year)
WHERE source IN ('births', 'deaths')
GROUP BY ALL
