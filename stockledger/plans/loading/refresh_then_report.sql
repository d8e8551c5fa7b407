-- uses: load_fact_lines = refresh_incremental, master_time = last_refresh_time, store_report
SELECT * FROM store_report
