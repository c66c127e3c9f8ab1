WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
), e AS (SELECT dataset, line_no, unnest(items) AS item FROM tx),
hits AS (SELECT e.dataset, e.line_no, list_sort(list(DISTINCT f.feature_idx)) AS idx
         FROM e JOIN feats f ON f.dataset = e.dataset AND f.item = e.item GROUP BY e.dataset, e.line_no)
SELECT t.dataset, t.line_no, coalesce(h.idx, []::BIGINT[]) AS idx
FROM tx t LEFT JOIN hits h ON h.dataset = t.dataset AND h.line_no = t.line_no
