SELECT id, end_date, provider, principal
FROM import_job
JOIN import_principals USING (id)
JOIN (SELECT id AS provider_account_id, name AS provider FROM provider_account) USING (provider_account_id)
WHERE end_date IS NOT NULL
