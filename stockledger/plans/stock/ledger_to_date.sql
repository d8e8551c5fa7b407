-- The ledger through the report day, with each line's net movement and net sales.
-- uses: stock_ledger, report_settings
SELECT stock_ledger.*, as_of, in_qty::DECIMAL(19, 4) - out_qty AS net,
       if(source_type = 'SALE', -net, 0) AS sold
FROM stock_ledger JOIN report_settings ON txn_date <= as_of
