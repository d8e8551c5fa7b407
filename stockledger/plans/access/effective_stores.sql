-- uses: report_requests
SELECT request_id, caller_id,
       if(allowed_stores IS NULL, store_codes,
          list_sort([code FOR code IN coalesce(store_codes, allowed_stores)
                     IF list_contains(allowed_stores, code)])) AS effective_stores
FROM report_requests
