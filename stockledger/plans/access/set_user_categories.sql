-- uses: grants_after_requests
SELECT user_id, unnest(categories) AS category FROM grants_after_requests
