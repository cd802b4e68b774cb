SELECT * FROM condition_string_equals UNION SELECT * FROM condition_arn_equals
