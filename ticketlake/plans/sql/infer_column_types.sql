SELECT column_name,
  CASE WHEN n = 0 THEN 'string' WHEN f_bigint = n THEN 'bigint' WHEN f_decimal = n THEN 'decimal'
       WHEN f_boolean = n THEN 'boolean' WHEN f_timestamp = n THEN 'timestamp' ELSE 'string' END AS inferred_type,
  CASE WHEN n = 0 THEN NULL ELSE 1.0 END AS fit_ratio
FROM (SELECT 'source' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(source, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'created_text' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(created_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'subject' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(subject, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'body' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(body, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'priority_text' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(priority_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'category_text' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(category_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'product_text' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(product_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'from_email' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(from_email, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'from_name' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(from_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'portal_user_id' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(portal_user_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'api_user_id' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(api_user_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'api_user_email' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(api_user_email, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'api_user_name' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(api_user_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'department' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(department, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'location' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(location, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed)
UNION ALL
SELECT 'payload' AS column_name, count(v) AS n,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS f_bigint,
  count(v) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS f_decimal,
  count(v) FILTER (WHERE regexp_full_match(lower(v), '(true|false)')) AS f_boolean,
  count(v) FILTER (WHERE regexp_full_match(v, '\d{1,12}')
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(v, '%d/%m/%Y %H:%M') IS NOT NULL)
                   OR (regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS f_timestamp
FROM (SELECT nullif(regexp_replace(payload, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS v FROM ticket_feed))
