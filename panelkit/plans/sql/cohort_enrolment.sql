-- uses: figures
SELECT s.state, s.year, s.sex, s.amount::BIGINT AS students, count(b.year)::INTEGER AS cohort_years,
    sum(b.amount)::DOUBLE AS cohort_births,
    CASE WHEN cohort_years = 6 AND cohort_births > 0 THEN s.amount::DOUBLE / cohort_births END AS enrolment_ratio
FROM figures s
LEFT JOIN figures b
    ON b.source = 'births' AND b.state = s.state AND b.sex = s.sex AND s.year BETWEEN b.year + 7 AND b.year + 12
WHERE s.source = 'students' AND s.sex IN ('Male', 'Female') AND s.state <> 'Federation'
GROUP BY s.state, s.year, s.sex, s.amount
