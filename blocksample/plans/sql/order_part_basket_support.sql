-- Support of {1,2}, {2,3} and {1,99} over orders, items = distinct part numbers mod 20.
WITH o AS (SELECT l_orderkey, list(DISTINCT l_partkey % 20) AS items FROM lineitem GROUP BY 1),
c AS (SELECT * FROM (VALUES ('{1,2}', [1, 2]), ('{2,3}', [2, 3]), ('{1,99}', [1, 99])) v(itemset, items))
SELECT c.itemset, (SELECT count(*) FROM o WHERE list_has_all(o.items, c.items)) AS support FROM c
