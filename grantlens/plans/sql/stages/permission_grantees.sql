SELECT provider_type, arn, element, account_id
FROM share_elements
WHERE record_id IS NULL AND service = 'ec2'
