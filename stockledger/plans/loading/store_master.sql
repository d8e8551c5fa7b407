-- uses: master_time
SELECT store_code, max(store_name) AS store_name
FROM erp_store JOIN master_time ON entered_at <= read_at AND coalesce(removed_at > read_at, true)
WHERE store_code IS NOT NULL AND store_name IS NOT NULL
GROUP BY store_code
