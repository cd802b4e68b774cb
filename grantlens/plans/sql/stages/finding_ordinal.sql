SELECT ordinal, table_name, resource_id, arn FROM audited_findings
