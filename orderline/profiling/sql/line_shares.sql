SELECT round_even(1000 * count(*) FILTER (is_eligible AND is_late)
                  / nullif(count(*) FILTER (is_eligible), 0), 0) / 10 AS late_line_pct,
       round_even(1000 * count(*) FILTER (is_loss) / nullif(count(*), 0), 0) / 10 AS loss_line_pct
FROM (SELECT coalesce(order_status, '') NOT IN ('CANCELED', 'SUSPECTED_FRAUD') AS is_eligible,
             days_for_shipping_real > days_for_shipment_scheduled AS is_late,
             order_profit_per_order < 0 AS is_loss
      FROM raw_order_lines)
