SELECT source_file, operator_id, year, quarter, amount, mean, stddev, (amount - mean) / stddev AS z_score
FROM consolidate_expenses
JOIN operator_state_report USING (legal_name, state)
WHERE stddev > 0 AND abs(z_score) > 2
