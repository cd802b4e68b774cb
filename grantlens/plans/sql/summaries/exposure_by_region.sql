SELECT split_part(arn, ':', 4) AS region, coalesce(service, 'unknown') AS service, count(*) AS findings,
  count(*) FILTER (rank = 0) AS public_count, count(*) FILTER (rank = 1) AS external_count,
  count(*) FILTER (rank = 2) AS inorg_count, count(*) FILTER (rank = 3) AS private_count
FROM audited_findings
GROUP BY ALL
