-- uses: valued_lots, user_entitlements
SELECT user_id, store_name, sum(COLUMNS('_qty$'))::DECIMAL(19, 4), sum(COLUMNS('_value$'))
FROM user_entitlements
JOIN valued_lots
  ON (allowed_stores IS NULL OR list_contains(allowed_stores, store_code))
 AND (allowed_categories IS NULL OR list_contains(allowed_categories, category))
GROUP BY user_id, store_name
