SELECT message_id, item_pos::INT AS item_pos, unnest(line), is_kept AS kept,
    CASE WHEN is_kept THEN
        row_number() OVER (PARTITION BY message_id, is_kept ORDER BY item_pos) - 1
    END::INT AS line_pos,
    voided, sku
FROM sale_elements
