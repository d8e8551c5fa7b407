-- The ten tables. Only fact feeds have a bookmark.
SELECT * FROM (VALUES
    ('store', NULL),
    ('product_file', NULL),
    ('product_stock', NULL),
    ('purchase_rcv_details', 'PurchaseRcvDetails'),
    ('store_delivery_details', 'StoreDeliveryDetails'),
    ('store_delivery_receive', 'StoreDeliveryReceive'),
    ('store_dml', 'StoreDml'),
    ('purchase_return_details', 'PurchaseReturnDetails'),
    ('inv_tracking_summary', 'InvTrackingSummary'),
    ('sale', 'Sale')
) AS feeds(table_name, bookmark)
