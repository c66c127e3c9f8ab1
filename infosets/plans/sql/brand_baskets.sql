SELECT l.l_orderkey AS tid,
       coalesce(list_sort(list(DISTINCT p.p_brand) FILTER (WHERE p.p_brand IS NOT NULL)), []::VARCHAR[]) AS items
FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey
GROUP BY l.l_orderkey
