SELECT TIMESTAMPTZ '2024-04-02 02:00:00+00' AS created_at,
       TIMESTAMPTZ '2024-04-02 02:00:00+00' AS updated_at, *
FROM {{latest_spend_per_key}}
