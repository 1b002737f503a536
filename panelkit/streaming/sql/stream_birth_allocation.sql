-- uses: figures, allocation_modes
SELECT state, year, sex, count_fill AS live_births,
    NOT EXISTS (
        FROM figures f
        WHERE f.source = 'births' AND f.state = a.state AND f.year = a.year AND f.sex IN ('Male', 'Female')
    ) AS is_estimate
FROM allocation_modes a
WHERE source = 'births'
