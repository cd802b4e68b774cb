SELECT id, uri, if(uri = '*', uri, split_part(uri, ':', 5)) AS account_id FROM aws_resource
