-- uses: latest_revisions
SELECT source AS dataset, state, district, year, sex, ethnicity, revision_id, issued_at, withdrawn,
    amount::DOUBLE AS amount, revisions
FROM latest_revisions
