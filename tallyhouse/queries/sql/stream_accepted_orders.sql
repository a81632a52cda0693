SELECT DISTINCT * FROM bronze_orders WHERE row_id IS NOT NULL
