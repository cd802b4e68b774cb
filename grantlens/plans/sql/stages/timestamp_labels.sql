SELECT id, end_date, strftime(make_timestamp(epoch_us(end_date)), '%a, %d %b %Y %H:%M:%S UTC') AS label
FROM completed_imports
