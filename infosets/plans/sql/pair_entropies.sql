WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
),
d AS (SELECT list_sort(items) AS items FROM tx WHERE dataset = 'corpus_01'),
n AS (SELECT count(*)::DOUBLE AS n FROM d),
f AS (SELECT item FROM feats WHERE dataset = 'corpus_01'),
cnt AS (SELECT item, count(*) AS c FROM (SELECT unnest(items) AS item FROM d) GROUP BY item),
fc AS (SELECT f.item, coalesce(cnt.c, 0) AS c FROM f LEFT JOIN cnt ON cnt.item = f.item),
co AS (SELECT a, b, count(*) AS ab FROM (
         SELECT x.a, unnest(list_slice(x.items, x.i + 1, len(x.items))) AS b FROM (
           SELECT items, unnest(items) AS a, generate_subscripts(items, 1) AS i FROM d) x)
       GROUP BY a, b),
p AS (SELECT fa.item AS a, fb.item AS b, fa.c AS ca, fb.c AS cb, coalesce(co.ab, 0) AS ab
      FROM fc fa JOIN fc fb ON fa.item < fb.item LEFT JOIN co ON co.a = fa.item AND co.b = fb.item)
SELECT [a, b] AS itemset,
  (CASE WHEN ab > 0 THEN -(ab / n) * ln(ab / n) ELSE 0 END)
  + (CASE WHEN ca - ab > 0 THEN -((ca - ab) / n) * ln((ca - ab) / n) ELSE 0 END)
  + (CASE WHEN cb - ab > 0 THEN -((cb - ab) / n) * ln((cb - ab) / n) ELSE 0 END)
  + (CASE WHEN n - ca - cb + ab > 0 THEN -((n - ca - cb + ab) / n) * ln((n - ca - cb + ab) / n) ELSE 0 END) AS entropy
FROM p CROSS JOIN n
