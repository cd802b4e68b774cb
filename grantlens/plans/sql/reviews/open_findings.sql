SELECT owner_account, ordinal, arn, access, if(verdict IS NULL, 'undecided', 'confirmed') AS review_state,
  review_id, reviewed_at
FROM org_wide_report LEFT JOIN review_decisions USING (arn)
WHERE access IN ('Public', 'External Accounts') AND verdict IS DISTINCT FROM 'intended'
