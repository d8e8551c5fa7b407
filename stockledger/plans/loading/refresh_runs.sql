-- The runs of each job that starts from an empty warehouse.
SELECT schedule, run_no, run_day::DATE + INTERVAL 23 HOUR AS run_at, overlap_days
FROM (VALUES
    ('monthly', 1, '2025-05-31', 30),
    ('monthly', 2, '2025-06-30', 30),
    ('monthly', 3, '2025-06-30', 365),
    ('ten_daily', 1, '2025-05-31', 30),
    ('ten_daily', 2, '2025-06-10', 30),
    ('ten_daily', 3, '2025-06-20', 30),
    ('ten_daily', 4, '2025-06-30', 30),
    ('from_april', 1, '2025-04-30', 30),
    ('from_april', 2, '2025-05-31', 30),
    ('from_april', 3, '2025-06-20', 30),
    ('from_april', 4, '2025-06-30', 30),
    ('with_backfill', 1, '2025-04-30', 30),
    ('with_backfill', 2, '2025-05-31', 30),
    ('with_backfill', 3, '2025-06-20', 30),
    ('with_backfill', 4, '2025-06-30', 30),
    ('with_backfill', 5, '2025-06-30', 365)
) AS runs(schedule, run_no, run_day, overlap_days)
