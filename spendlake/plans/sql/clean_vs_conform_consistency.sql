SELECT start_date, resource_group, source_system, region,
       CASE action WHEN 'insert' THEN 'missing_in_clean' WHEN 'untouched' THEN 'only_in_clean'
            ELSE 'amount_differs' END AS status,
       old_amount AS clean_amount, new_amount AS conform_amount
FROM {{clean_key_match}}
WHERE action <> 'update' OR amount_changed
