WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), e AS (SELECT dataset, line_no, unnest(items) AS item FROM tx),
used AS (SELECT DISTINCT dataset, item FROM e),
firsts AS (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
           WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item),
tagged AS (
  SELECT l.dataset, l.line_no, l.item,
         CASE WHEN regexp_full_match(l.item, '[ \t\n\x0B\f\r]*') THEN 'blank'
              WHEN l.line_no > f.first_line THEN 'repeat'
              WHEN u.item IS NULL THEN 'unused' END AS issue
  FROM feature_lines l
  LEFT JOIN firsts f ON f.dataset = l.dataset AND f.item = l.item
  LEFT JOIN used u ON u.dataset = l.dataset AND u.item = l.item)
SELECT dataset, line_no, item, issue FROM tagged WHERE issue IS NOT NULL
