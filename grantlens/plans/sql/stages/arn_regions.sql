SELECT id, uri, split_part(uri, ':', 4) AS region FROM aws_resource
