SELECT id, 'resource_group' AS column_name, resource_group AS value,
       CAST(length(resource_group) AS INTEGER) AS length
FROM spend_versions WHERE length(resource_group) > 40
UNION ALL SELECT id, 'source_system', source_system, CAST(length(source_system) AS INTEGER)
FROM spend_versions WHERE length(source_system) > 10
UNION ALL SELECT id, 'tags', tags, CAST(length(tags) AS INTEGER) FROM spend_versions WHERE length(tags) > 20
UNION ALL SELECT id, 'region', region, CAST(length(region) AS INTEGER)
FROM spend_versions WHERE length(region) > 20
