-- uses: distinct_revisions
SELECT dataset, issued_at::DATE AS issue_day, count(*) AS revisions, count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (NOT is_usable) AS unusable
FROM distinct_revisions
GROUP BY ALL
