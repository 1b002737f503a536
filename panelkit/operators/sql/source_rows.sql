-- The rows of the four sources with clean labels; "spelled" holds the row as it was sent.
-- uses: raw_rows, readings
SELECT r.source, st.state, coalesce(r.district, '') AS district, coalesce(r.year, dt.year) AS year, sx.sex,
    ag.folded AS age, et.folded AS ethnicity, r.value, sx.folded AS folded_sex, st.folded AS folded_state,
    r AS spelled
FROM raw_rows r
LEFT JOIN readings st ON st.text = r.state
LEFT JOIN readings dt ON dt.text = r.date
LEFT JOIN readings sx ON sx.text = r.sex
LEFT JOIN readings ag ON ag.text = r.age
LEFT JOIN readings et ON et.text = r.ethnicity
