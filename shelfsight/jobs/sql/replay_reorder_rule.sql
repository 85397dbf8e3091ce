WITH RECURSIVE d AS (SELECT DISTINCT date, store_id, item_id, coalesce(receipts, 0) AS receipts,
                                coalesce(demand, 0) AS demand FROM store_demand),
a AS (SELECT DISTINCT store_id, item_id, opening_stock, base_demand AS base FROM assortment),
r AS (SELECT d.*, a.opening_stock, a.base, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS rn
      FROM d JOIN a USING (store_id, item_id)),
-- low: rows low on stock since the last delivery, this one included
steps AS (
  SELECT store_id, item_id, 0::BIGINT AS rn, opening_stock AS stock, 0 AS low, 0::BIGINT AS arrived, false AS came,
         0::BIGINT AS demand, 0::BIGINT AS lost, opening_stock AS reported_stock, 0::BIGINT AS reported_lost
  FROM r WHERE rn = 1
  UNION ALL
  SELECT n.store_id, n.item_id, n.rn, greatest(0, n.stock + n.arrived - n.demand), CASE WHEN n.came THEN 0 ELSE n.low END,
         n.arrived, n.came, n.demand, greatest(0, n.demand - n.stock - n.arrived),
         greatest(0, n.reported_stock + n.receipts - n.demand), greatest(0, n.demand - n.reported_stock - n.receipts)
  FROM (SELECT r.store_id, r.item_id, r.rn, s.stock, r.demand, r.receipts, s.reported_stock,
               s.low + (s.stock < 2 * r.base)::INT AS low, s.low + (s.stock < 2 * r.base)::INT = 4 AS came,
               CASE WHEN s.low + (s.stock < 2 * r.base)::INT = 4
                    THEN (floor(10 * r.base) + floor(5 * r.base))::BIGINT ELSE 0 END AS arrived
        FROM steps s JOIN r ON r.store_id = s.store_id AND r.item_id = s.item_id AND r.rn = s.rn + 1) n
)
SELECT store_id, item_id, count(*) AS rows, sum(demand)::BIGINT AS demand, count(*) FILTER (came) AS deliveries,
       sum(arrived)::BIGINT AS delivered, sum(lost)::BIGINT AS lost, arg_max(stock, rn) AS closing_stock,
       sum(reported_lost)::BIGINT AS reported_lost
FROM steps WHERE rn > 0 GROUP BY ALL
