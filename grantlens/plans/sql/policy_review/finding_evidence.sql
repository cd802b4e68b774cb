SELECT id AS attribute_id, resource_id, statement_no, arn, sid, account_id, relation,
  if((statement, account_id) IN (SELECT statement, account_id FROM statement_principals), 'principal',
    'condition') AS via,
  array_to_string(actions, ', ') AS actions
FROM outside_grants
