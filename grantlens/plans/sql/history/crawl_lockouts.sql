WITH failure AS (
  SELECT DISTINCT uri, observed_at, record_id
  FROM crawl_record JOIN crawl_validation USING (record_id)
  SEMI JOIN supported_types ON service = supported_service AND coalesce(list_contains(types, provider_type), true)
  WHERE verdict IN ('not_read', 'unreadable')
)
SELECT failure.uri, good.observed_at AS last_read, good.access AS last_access,
  min(failure.observed_at) AS failing_since, count(*) AS failed_reads
FROM failure LEFT JOIN readings AS good ON good.uri = failure.uri AND good.is_newest
WHERE good.uri IS NULL OR (failure.observed_at, failure.record_id) > (good.observed_at, good.record_id)
GROUP BY ALL
