-- uses: distinct_revisions
SELECT revision_id, dataset, state, district, year, sex, ethnicity,
    (row_number() OVER cell)::INTEGER AS version_no, issued_at AS valid_from,
    lead(issued_at) OVER cell AS valid_to, r.amount::DOUBLE AS amount,
    (r.amount - lag(r.amount) OVER cell)::DOUBLE AS amount_change
FROM distinct_revisions r
WHERE is_usable
WINDOW cell AS (PARTITION BY dataset, state, district, year, sex, ethnicity ORDER BY issued_at, revision_id)
