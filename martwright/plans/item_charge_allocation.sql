-- uses: items_in_force, current_orders
WITH weighted AS (
    SELECT i.project, order_item_id, order_id, row_total_with_discount AS goods_amount,
           (coalesce(shipping_amount, 0) * 100)::HUGEINT AS shipping,
           (coalesce(giftcard_amount, 0) * 100)::HUGEINT AS giftcard,
           if(max(goods_amount) OVER (PARTITION BY i.project, order_id) > 0,
              (greatest(goods_amount, 0) * 100)::HUGEINT, 1) AS weight
    FROM items_in_force i JOIN current_orders o ON o.project = i.project AND o.entity_id = i.order_id
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY project, order_id ORDER BY order_item_id) AS so_far,
           sum(weight) OVER (PARTITION BY project, order_id) AS whole
    FROM weighted
)
SELECT project, order_item_id, order_id, goods_amount,
       ((shipping * so_far // whole - shipping * (so_far - weight) // whole)::BIGINT
           * 0.01)::DECIMAL(18, 2) AS shipping_amount,
       ((giftcard * so_far // whole - giftcard * (so_far - weight) // whole)::BIGINT
           * 0.01)::DECIMAL(18, 2) AS giftcard_amount,
       (goods_amount + shipping_amount - giftcard_amount)::DECIMAL(18, 2) AS paid_amount
FROM running
