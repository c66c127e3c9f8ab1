WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
),
d AS (SELECT items FROM tx WHERE dataset = 'corpus_07'),
n AS (SELECT count(*)::DOUBLE AS n FROM d),
counts AS (SELECT item, count(*) AS n_with FROM (SELECT unnest(items) AS item FROM d) GROUP BY item),
j AS (SELECT f.item, coalesce(c.n_with, 0) AS n_with, n.n FROM feats f CROSS JOIN n
      LEFT JOIN counts c ON c.item = f.item WHERE f.dataset = 'corpus_07')
SELECT item,
  (CASE WHEN n_with > 0 THEN -(n_with / n) * ln(n_with / n) ELSE 0 END)
  + (CASE WHEN n - n_with > 0 THEN -((n - n_with) / n) * ln((n - n_with) / n) ELSE 0 END) AS entropy
FROM j
