-- uses: cell_rows, latest_revisions
SELECT source, state, district, year, sex, ethnicity, coalesce(sum(value), 0)::DOUBLE AS amount,
    NULL::BIGINT AS revision_id
FROM cell_rows ANTI JOIN latest_revisions USING (source, state, district, year, sex, ethnicity)
WHERE source <> 'population'
GROUP BY source, state, district, year, sex, ethnicity
UNION ALL
SELECT source, state, district, year, sex, ethnicity, amount::DOUBLE, revision_id
FROM latest_revisions
WHERE NOT withdrawn
