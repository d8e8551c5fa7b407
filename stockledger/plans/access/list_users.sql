SELECT user_id, email, row_number() OVER (ORDER BY email NULLS LAST, user_id) AS list_position
FROM app_user
WHERE '00000000-0000-4000-8000-000000000001' IN (SELECT user_id FROM app_user WHERE is_admin)
