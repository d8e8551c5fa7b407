-- The loaded lines that their status lets through.
-- uses: load_fact_lines
SELECT * FROM load_fact_lines
WHERE CASE upper(trim(status, ' '))
          WHEN 'REJECTED' THEN table_name = 'store_delivery_receive'
          WHEN 'PENDING' THEN table_name <> 'purchase_rcv_details'
          ELSE true END
