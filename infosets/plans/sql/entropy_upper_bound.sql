WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
),
b AS MATERIALIZED (SELECT item FROM feats WHERE dataset = 'corpus_07' AND feature_idx < 6),
d AS (SELECT items FROM tx WHERE dataset = 'corpus_07'),
n AS (SELECT count(*)::DOUBLE AS n FROM d),
sets AS (SELECT [b1.item] AS s FROM b b1
         UNION ALL SELECT [b1.item, b2.item] FROM b b1 JOIN b b2 ON b1.item < b2.item),
hist AS (SELECT s, list_sort(list_filter(d.items, lambda v: list_contains(s, v))) AS pattern, count(*) AS c
         FROM d CROSS JOIN sets GROUP BY s, pattern),
ent AS (SELECT s, -sum((c / n.n) * ln(c / n.n)) AS h FROM hist CROSS JOIN n GROUP BY s),
single AS (SELECT s[1] AS item, h FROM ent WHERE len(s) = 1),
cand AS (SELECT [b1.item, b2.item, b3.item] AS itemset FROM b b1 JOIN b b2 ON b1.item < b2.item JOIN b b3 ON b2.item < b3.item),
sums AS (SELECT c.itemset, sum(si.h) AS plain FROM cand c JOIN single si ON list_contains(c.itemset, si.item) GROUP BY c.itemset),
pairs AS (SELECT c.itemset, min(e.h + si.h) AS via_pair
          FROM cand c JOIN ent e ON len(e.s) = 2 AND list_has_all(c.itemset, e.s)
          JOIN single si ON list_contains(c.itemset, si.item) AND NOT list_contains(e.s, si.item)
          GROUP BY c.itemset)
SELECT s.itemset, least(s.plain, coalesce(p.via_pair, s.plain)) AS bound FROM sums s LEFT JOIN pairs p ON p.itemset = s.itemset
