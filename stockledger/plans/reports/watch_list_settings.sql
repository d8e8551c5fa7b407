-- The report day, with transfers matched among the watched stores only.
SELECT DATE '2025-06-30' AS as_of, ['100010001', '100010004', '100010006', '100010009'] AS stores
