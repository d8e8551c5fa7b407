-- The area manager's grants, or no limits if there is no such user.
-- uses: user_entitlements
SELECT first(allowed_stores) AS allowed_stores, first(allowed_categories) AS allowed_categories
FROM user_entitlements
WHERE user_id = '00000000-0000-4000-8000-000000000002'
