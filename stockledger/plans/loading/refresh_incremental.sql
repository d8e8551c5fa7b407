-- uses: published_lines
SELECT * EXCLUDE (schedule, run_no) FROM published_lines WHERE schedule = 'monthly' AND run_no = 2
