SELECT * FROM completed_imports ORDER BY end_date DESC, provider NULLS LAST, principal NULLS LAST, id LIMIT 1
