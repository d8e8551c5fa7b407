-- The day that stock figures are given for, and the stores whose transfers are matched.
SELECT DATE '2025-06-30' AS as_of, NULL::VARCHAR[] AS stores
