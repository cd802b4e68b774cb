SELECT table_name, resource_id, arn, access, rank FROM audited_findings
