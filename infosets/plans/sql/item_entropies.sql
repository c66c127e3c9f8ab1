WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
), e AS (SELECT dataset, line_no, unnest(items) AS item FROM tx),
sizes AS (SELECT dataset, count(*)::DOUBLE AS n FROM tx GROUP BY dataset),
counts AS (SELECT dataset, item, count(*) AS n_with FROM e GROUP BY dataset, item),
j AS (SELECT f.dataset, f.item, coalesce(c.n_with, 0)::BIGINT AS n_with, s.n
      FROM feats f LEFT JOIN counts c ON c.dataset = f.dataset AND c.item = f.item
      LEFT JOIN sizes s ON s.dataset = f.dataset)
SELECT dataset, item, n_with,
  CASE WHEN n IS NULL OR n = 0 THEN 0.0 ELSE
    (CASE WHEN n_with > 0 THEN -(n_with / n) * ln(n_with / n) ELSE 0 END)
  + (CASE WHEN n - n_with > 0 THEN -((n - n_with) / n) * ln((n - n_with) / n) ELSE 0 END) END AS entropy
FROM j
