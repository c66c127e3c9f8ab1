WITH tx AS (
  SELECT dataset, line_no, list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i) AS items
  FROM (SELECT dataset, line_no, string_split(line, ' ') AS s FROM basket_lines)
), feats AS MATERIALIZED (
  SELECT dataset, item, (count(*) OVER (PARTITION BY dataset ORDER BY first_line
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT AS feature_idx
  FROM (SELECT dataset, item, min(line_no) AS first_line FROM feature_lines
        WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset, item)
), e AS (SELECT dataset, line_no, unnest(items) AS item FROM tx),
nf AS (SELECT dataset, count(*) AS n FROM feats GROUP BY dataset),
ni AS (SELECT dataset, count(DISTINCT item) AS n FROM e GROUP BY dataset),
r AS (SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE len(items) = 0) AS n_empty,
             sum(len(items)) AS n_pairs, count(*) FILTER (WHERE line_no % 2 = 0) AS n_split0,
             count(*) FILTER (WHERE line_no % 2 = 1) AS n_split1 FROM tx GROUP BY dataset)
SELECT r.dataset, r.n_rows::BIGINT AS n_rows, r.n_empty::BIGINT AS n_empty, coalesce(nf.n, 0)::BIGINT AS n_features,
       coalesce(ni.n, 0)::BIGINT AS n_items, r.n_pairs::BIGINT AS n_pairs, r.n_split0::BIGINT AS n_split0,
       r.n_split1::BIGINT AS n_split1
FROM r LEFT JOIN nf ON nf.dataset = r.dataset LEFT JOIN ni ON ni.dataset = r.dataset
