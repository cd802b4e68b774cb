SELECT end_date AS imported,
  TIMESTAMPTZ '2024-05-06 00:00:00+00' AS generated,
  split_part(principal, ':', 5) AS account,
  if(starts_with(provider, 'OrgDummy'), '<NONE>', provider) AS organization,
  strftime(make_timestamp(epoch_us(imported)), '%a, %d %b %Y %H:%M:%S UTC') AS imported_label,
  strftime(make_timestamp(epoch_us("generated")), '%a, %d %b %Y %H:%M:%S UTC') AS generated_label
FROM latest_import
