WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
), a AS MATERIALIZED (SELECT list(item ORDER BY feature_idx) AS l FROM feats WHERE dataset = 'corpus_07' AND feature_idx < 4),
cand AS (SELECT list_sort([a.l[i], a.l[j]]) AS itemset FROM a CROSS JOIN range(1, 5) r1(i) CROSS JOIN range(1, 5) r2(j) WHERE i < j
         UNION ALL SELECT list_sort(a.l) AS itemset FROM a),
h AS (SELECT c.itemset, list_sort(list_filter(t.items, lambda v: list_contains(c.itemset, v))) AS pattern
      FROM tx t CROSS JOIN cand c WHERE t.dataset = 'corpus_07'),
hist AS (SELECT itemset, pattern, count(*)::BIGINT AS n FROM h GROUP BY itemset, pattern),
n AS (SELECT count(*)::DOUBLE AS n FROM tx WHERE dataset = 'corpus_07')
SELECT itemset, -sum((hist.n / n.n) * ln(hist.n / n.n)) AS entropy FROM hist CROSS JOIN n GROUP BY itemset
