SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, verdict, count(*) AS records,
  count(DISTINCT account_id) AS accounts, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM crawl_record) JOIN crawl_validation USING (record_id)
GROUP BY ALL
