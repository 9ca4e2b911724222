SELECT coalesce(sum(duplicate_rows), 0)::BIGINT AS duplicate_rows,
       (SELECT count(*) = count(DISTINCT [order_item_id]) FROM raw_order_lines) AS is_unique
FROM (${repeated_line_ids})
