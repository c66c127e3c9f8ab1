WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), e AS (SELECT dataset, line_no, unnest(items) AS item FROM tx)
SELECT d.dataset, coalesce(c.n, 0)::DOUBLE AS distinct_items
FROM (SELECT DISTINCT dataset FROM tx) d LEFT JOIN (SELECT dataset, count(DISTINCT item) AS n FROM e GROUP BY dataset) c
  ON c.dataset = d.dataset
