-- uses: grant_requests, store_master, loaded_products
SELECT * FROM (SELECT request_id, request_kind, unnest(items) AS item FROM grant_requests)
WHERE if(request_kind = 'set_stores', item IN (SELECT store_code FROM store_master),
         item IN (SELECT category FROM loaded_products)) IS NOT TRUE
