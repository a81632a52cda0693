SELECT customer_id, master_id, count(*) OVER (PARTITION BY master_id) AS group_size FROM identities
