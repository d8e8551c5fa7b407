-- When the masters were last published by the two monthly runs.
-- uses: refresh_outcomes
SELECT synced_at AS read_at FROM refresh_outcomes WHERE schedule = 'monthly' AND run_no = 2
