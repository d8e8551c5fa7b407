-- uses: stored_grants
WITH deleted AS (
    SELECT user_id FROM app_request
    WHERE request_kind = 'delete_user'
      AND caller_id IN (SELECT user_id FROM app_user WHERE is_admin)
),
rights AS (
    SELECT 'user_' || grant_kind || '_access' AS table_name, user_id, granted FROM stored_grants
    UNION ALL
    SELECT 'admin_users', user_id, '' FROM app_user WHERE is_admin
)
SELECT * FROM rights ANTI JOIN deleted USING (user_id)
