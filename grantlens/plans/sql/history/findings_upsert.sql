SELECT uri, arg_max(record_id, place) AS record_id, arg_max(account_id, place) AS account_id,
  arg_max(access, place) AS access,
  CASE WHEN arg_max(rank, place) <= 1 THEN 'open' WHEN min(rank) <= 1 THEN 'resolved' ELSE 'clean' END AS finding_state,
  min(observed_at) AS first_seen, max(observed_at) AS last_seen,
  min(observed_at) FILTER (rank <= 1) AS first_exposed, max(observed_at) FILTER (rank <= 1) AS last_exposed
FROM readings
GROUP BY uri
