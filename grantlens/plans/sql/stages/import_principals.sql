WITH job AS (SELECT id, TRY_CAST(configuration AS JSON) -> '$.principal.provider_uri' AS value FROM import_job)
SELECT id, CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS principal,
  string_split(principal, ':')[5] AS account
FROM job
