-- Walks every chain one step at a time until it ends or comes to a name for the second time.
WITH RECURSIVE walk AS (
    SELECT alias_name, alias_name AS reached, [alias_name] AS seen FROM state_aliases
    UNION ALL
    SELECT w.alias_name, a.state, list_append(seen, a.state)
    FROM walk w JOIN state_aliases a ON a.alias_name = w.reached
    WHERE NOT list_contains(seen, a.state)
), ends AS (
    FROM walk WHERE reached NOT IN (SELECT alias_name FROM state_aliases WHERE alias_name <> state)
)
SELECT alias_name, reached AS final_state, (len(seen) - 1)::INTEGER AS hops, reached IS NULL AS is_loop
FROM state_aliases LEFT JOIN ends USING (alias_name)
