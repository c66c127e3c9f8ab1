WITH feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
),
x AS MATERIALIZED (SELECT list(item ORDER BY feature_idx) AS xs FROM feats WHERE dataset = 'corpus_07' AND feature_idx < 2)
SELECT f.item, list_sort(list_append(x.xs, f.item)) AS itemset
FROM feats f CROSS JOIN x WHERE f.dataset = 'corpus_07' AND f.feature_idx >= 2
