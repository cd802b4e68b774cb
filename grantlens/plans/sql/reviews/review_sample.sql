SELECT service, access,
  row_number() OVER (PARTITION BY service, access ORDER BY sha256('audit:' || arn)) AS draw_no, arn,
  count(*) OVER (PARTITION BY service, access) AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM (SELECT DISTINCT coalesce(service, 'unknown') AS service, access, arn FROM audited_findings)
QUALIFY draw_no <= 25
