WITH agreement AS (
    SELECT is_cancelled = if(order_status IN ('CANCELED', 'SUSPECTED_FRAUD'), 1, 0) AS is_cancelled,
           is_fraud = if(order_status = 'SUSPECTED_FRAUD', 1, 0) AS is_fraud,
           is_late = if(actual_days > scheduled_days, 1, 0) AS is_late,
           is_loss = if(profit < 0, 1, 0) AS is_loss,
           delay_days IS NOT DISTINCT FROM actual_days - scheduled_days AS delay_days,
           coalesce(abs(net_sales - due_net) <= 0.01, coalesce(net_sales, due_net) IS NULL) AS net_sales,
           coalesce(abs(stored - due_margin) <= 0.0001, coalesce(stored, due_margin) IS NULL) AS margin
    FROM (SELECT *, gross_sales - discount AS due_net, if(isnan(margin), NULL, margin) AS stored,
                 profit::DOUBLE / nullif(net_sales, 0)::DOUBLE AS due_margin
          FROM fact_order_lines)
)
SELECT indicator, mismatches
FROM (SELECT count(nullif(COLUMNS(*), true)) FROM agreement)
     UNPIVOT (mismatches FOR indicator IN (COLUMNS(*)))
