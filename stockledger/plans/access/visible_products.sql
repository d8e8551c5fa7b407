-- uses: area_manager_grants, loaded_products
SELECT loaded_products.*
FROM loaded_products
JOIN area_manager_grants
  ON allowed_categories IS NULL OR list_contains(allowed_categories, category)
