-- uses: published_totals
SELECT * EXCLUDE (schedule, run_no) FROM published_totals WHERE schedule = 'ten_daily'
