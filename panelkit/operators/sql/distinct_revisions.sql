-- Every revision once, with its cell read cleanly.
-- uses: readings
SELECT DISTINCT revision_id, issued_at, dataset, st.state, coalesce(r.district, '') AS district, dt.year,
    sx.sex, et.folded AS ethnicity, withdrawn,
    CASE WHEN NOT withdrawn AND isfinite(abs) THEN abs::VARCHAR::DECIMAL(30, 6) END AS amount,
    dataset IN ('births', 'deaths') AND st.state IS NOT NULL AND dt.year IS NOT NULL AND sx.sex IS NOT NULL
        AND et.folded IS NOT NULL AND (withdrawn OR amount IS NOT NULL) AS is_usable
FROM vital_revisions r
LEFT JOIN readings st ON st.text = r.state
LEFT JOIN readings dt ON dt.text = r.date
LEFT JOIN readings sx ON sx.text = r.sex
LEFT JOIN readings et ON et.text = r.ethnicity
