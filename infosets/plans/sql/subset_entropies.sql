WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
),
y AS MATERIALIZED (SELECT list_sort(list(item)) AS ys FROM feats WHERE dataset = 'corpus_07' AND feature_idx < 5),
subs AS (SELECT list_filter(y.ys, lambda v, i: (m >> (i - 1)) & 1 = 1) AS subset FROM y CROSS JOIN range(1, 31) r(m)),
n AS (SELECT count(*)::DOUBLE AS n FROM tx WHERE dataset = 'corpus_07'),
h AS (SELECT s.subset, list_sort(list_filter(t.items, lambda v: list_contains(s.subset, v))) AS pattern
      FROM tx t CROSS JOIN subs s WHERE t.dataset = 'corpus_07'),
hist AS (SELECT subset, pattern, count(*) AS c FROM h GROUP BY subset, pattern)
SELECT subset, -sum((c / n.n) * ln(c / n.n)) AS entropy FROM hist CROSS JOIN n GROUP BY subset
