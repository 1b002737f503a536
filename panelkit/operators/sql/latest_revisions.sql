-- The latest usable revision of each cell, and how many the cell has.
-- uses: distinct_revisions
SELECT dataset AS source, state, district, year, sex, ethnicity, revision_id, issued_at, withdrawn, amount,
    count(*) OVER cell AS revisions
FROM distinct_revisions
WHERE is_usable
WINDOW cell AS (PARTITION BY dataset, state, district, year, sex, ethnicity)
QUALIFY row_number() OVER (cell ORDER BY issued_at DESC, revision_id DESC) = 1
