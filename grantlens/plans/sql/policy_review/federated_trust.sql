WITH named AS (
  SELECT statement, resource_id, unnest(identity_providers) AS identity_provider
  FROM statement_facts
  WHERE effect = 'Allow'
), tested AS (
  SELECT named.*, exact, entries,
    if(identity_provider LIKE '%:saml-provider/%', 'saml', lower(string_split(identity_provider, ':oidc-provider/')[-1])) AS issuer,
    key = issuer || ':aud' AS on_audience, key = issuer || ':sub' AS on_subject
  FROM named LEFT JOIN required_tests USING (statement)
), checked AS (
  SELECT statement, resource_id, identity_provider,
    count(*) FILTER (on_audience AND exact) > 0 AS audience, count(*) FILTER (on_subject AND exact) > 0 AS subject,
    flatten(list(if(on_subject, entries, []))) AS subjects
  FROM tested
  GROUP BY statement, resource_id, identity_provider
)
SELECT resource_id, arn, identity_provider, count(*) AS statements,
  bool_and(audience) AS checks_audience, bool_and(subject) AS checks_subject,
  array_to_string(list_sort(list_distinct([one FOR one IN flatten(list(subjects)) IF regexp_matches(one, '[*?]')])), ', ')
    AS subject_patterns
FROM checked JOIN owned_resources USING (resource_id)
GROUP BY resource_id, arn, identity_provider
