WITH ds AS (SELECT DISTINCT dataset FROM basket_lines),
f AS (SELECT dataset, count(DISTINCT item) AS nf FROM feature_lines
      WHERE NOT regexp_full_match(item, '[ \t\n\x0B\f\r]*') GROUP BY dataset),
r AS (SELECT m.request_id, m.algorithm, m.k, m.splits, m.ratio, ds.dataset IS NOT NULL AS has_lines,
             coalesce(f.nf, 0) AS nf
      FROM mining_requests m LEFT JOIN ds ON ds.dataset = m.dataset LEFT JOIN f ON f.dataset = m.dataset),
c AS (SELECT request_id,
        CASE WHEN algorithm IS NULL OR algorithm NOT IN (1, 2) THEN 'bad_algorithm'
             WHEN NOT has_lines THEN 'unknown_dataset'
             WHEN k IS NULL THEN 'missing_k'
             WHEN k < 1 OR k >= nf THEN 'k_out_of_range'
             WHEN algorithm = 2 AND splits IS NOT NULL AND splits < 1 THEN 'bad_splits'
             WHEN algorithm = 2 AND ratio IS NOT NULL AND ratio < 1 THEN 'bad_ratio' END AS reason
      FROM r)
SELECT request_id, reason FROM c WHERE reason IS NOT NULL
