-- uses: stored_grants
SELECT viewer.user_id AS viewer_id, stored_grants.*
FROM app_user viewer JOIN stored_grants ON viewer.is_admin OR viewer.user_id = stored_grants.user_id
WHERE viewer.user_id IN ('00000000-0000-4000-8000-000000000001',
                         '00000000-0000-4000-8000-000000000002')
