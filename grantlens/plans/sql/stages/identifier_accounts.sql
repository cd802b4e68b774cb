SELECT *, if(starts_with(value, 'arn:'), split_part(value, ':', 5), value) AS account_id FROM condition_values
