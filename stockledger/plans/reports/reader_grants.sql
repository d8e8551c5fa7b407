-- The grants of a reader without limits.
SELECT NULL::VARCHAR[] AS allowed_stores, NULL::VARCHAR[] AS allowed_categories
