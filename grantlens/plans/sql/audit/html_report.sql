WITH escaped AS (
  SELECT ordinal, access, color, [
    (coalesce(cell, '')).replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
      .replace('"', '&#34;').replace('''', '&#39;').replace('+', '&#43;')
    FOR cell IN [arn, service, provider_type, inorg_label, external_label]
  ] AS cells
  FROM exposure_report JOIN display_labels USING (ordinal, arn)
)
SELECT ordinal, cells[1] AS arn_cell, cells[2] AS service_cell, cells[3] AS resource_cell, access AS access_cell,
  color, cells[4] AS inorg_cell, cells[5] AS external_cell
FROM escaped
