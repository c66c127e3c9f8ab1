WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
), x AS MATERIALIZED (SELECT list(item ORDER BY feature_idx) AS xs FROM feats WHERE dataset = 'corpus_07' AND feature_idx < 2),
lp AS (SELECT t.items, list_sort(list_filter(t.items, lambda v: list_contains(x.xs, v))) AS pattern
       FROM tx t CROSS JOIN x WHERE t.dataset = 'corpus_07'),
pt AS (SELECT pattern, count(*) AS c FROM lp GROUP BY pattern),
cw AS (SELECT pattern, item, count(*) AS n_with FROM (SELECT pattern, unnest(items) AS item FROM lp) GROUP BY pattern, item),
cont AS (
  SELECT f.item, pt.pattern, coalesce(cw.n_with, 0)::BIGINT AS n_with, (pt.c - coalesce(cw.n_with, 0))::BIGINT AS n_without
  FROM feats f CROSS JOIN pt LEFT JOIN cw ON cw.pattern = pt.pattern AND cw.item = f.item
  WHERE f.dataset = 'corpus_07' AND f.feature_idx >= 2)
SELECT item, pattern, n_with, n_without FROM cont
