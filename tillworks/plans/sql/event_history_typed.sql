SELECT barcode, retailstoreid, processedtime, business_date, item_count, paid AS total, discount,
    tax, coalesce(list_sum(line_amounts), 0)::DECIMAL(20, 2) AS line_amount,
    concat_ws(',',
        if(business_date IS NULL, 'business_date', NULL),
        if(item_count IS NULL, 'item_count', NULL),
        if(paid IS NULL, 'total', NULL),
        if(discount IS NULL, 'discount', NULL),
        if(tax IS NULL, 'tax', NULL)
    ) AS bad_fields,
    bad_fields <> '' AS quarantined
FROM archived_events
