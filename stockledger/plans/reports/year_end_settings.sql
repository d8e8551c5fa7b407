-- The last day of the previous year, for all stores.
SELECT DATE '2024-12-31' AS as_of, NULL::VARCHAR[] AS stores
