SELECT *
FROM publish_serving_tables
