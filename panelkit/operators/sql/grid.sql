-- Every target state with every panel year and both sexes.
SELECT list_order, state, year::INTEGER AS year, sex
FROM target_states, range(2000, 2020) years(year), (VALUES ('Male'), ('Female')) sexes(sex)
