SELECT ordinal, table_name, resource_id, arn, access, rank FROM audited_findings ORDER BY ordinal
