SELECT * FROM {{latest_spend_per_key}} WHERE source_system = 'aws_00_0'
