WITH orders AS (
    SELECT * FROM (${build_order_grain})
    WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
), followed AS (
    SELECT customer_id, is_late,
           (SELECT min(later.order_date - this.order_date)
            FROM orders AS later
            WHERE later.customer_id = this.customer_id
              AND later.order_date - this.order_date BETWEEN 1 AND 90) AS gap
    FROM orders AS this
    WHERE is_eligible = 1 AND order_date + 90 <= (SELECT max(order_date) FROM orders)
)
SELECT segment, is_late, count(*) AS followed_orders, count(gap) AS repurchased_orders,
       count(gap) / count(*) AS repurchase_share, sum(gap) / nullif(count(gap), 0) AS mean_gap_days
FROM followed LEFT JOIN dim_customer USING (customer_id)
GROUP BY segment, is_late
