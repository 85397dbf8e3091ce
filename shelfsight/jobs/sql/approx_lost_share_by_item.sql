WITH RECURSIVE d AS (SELECT DISTINCT date, store_id, item_id, coalesce(receipts, 0) AS receipts,
                                coalesce(demand, 0) AS demand FROM store_demand),
a AS (SELECT DISTINCT store_id, item_id, opening_stock, base_demand FROM assortment),
r AS (SELECT d.*, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS rn FROM d),
steps AS (
  SELECT r.rn, r.date, r.store_id, r.item_id, coalesce(a.opening_stock, 0) AS opening_stock, r.receipts, r.demand,
         least(coalesce(a.opening_stock, 0) + r.receipts, r.demand) AS sales, a.base_demand
  FROM r LEFT JOIN a USING (store_id, item_id) WHERE r.rn = 1
  UNION ALL
  SELECT r.rn, r.date, r.store_id, r.item_id, s.opening_stock + s.receipts - s.sales, r.receipts, r.demand,
         least(s.opening_stock + s.receipts - s.sales + r.receipts, r.demand), s.base_demand
  FROM steps s JOIN r ON r.store_id = s.store_id AND r.item_id = s.item_id AND r.rn = s.rn + 1
),
ledger AS (
  SELECT date, store_id, item_id, opening_stock, receipts, demand, sales, demand - sales AS lost,
         opening_stock + receipts - sales AS stock_on_hand,
         CAST(CASE WHEN opening_stock < 2 * base_demand THEN 1 ELSE 0 END AS INTEGER) AS reorder_flag,
         base_demand, rn
  FROM steps)
SELECT item_id, CAST(sum(demand) AS BIGINT) AS demand,
       CASE WHEN sum(demand) > 0 THEN CAST(sum(lost) AS DOUBLE) / CAST(sum(demand) AS DOUBLE) END AS lost_share
FROM ledger GROUP BY item_id
