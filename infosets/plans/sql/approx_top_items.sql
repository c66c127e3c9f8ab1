WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), e AS (SELECT dataset, line_no, unnest(items) AS item FROM tx),
c AS (SELECT dataset, item, count(*) AS n FROM e GROUP BY dataset, item),
r AS (SELECT dataset, item, n, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, item) AS rk FROM c)
SELECT dataset, item, n::DOUBLE AS n_est FROM r WHERE rk <= 100
