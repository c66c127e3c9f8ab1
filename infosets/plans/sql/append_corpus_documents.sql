WITH norm AS (
  SELECT doc_id, lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''),
         '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g'), '\n+', ' ', 'g'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
         ' +', ' ', 'g')) AS text
  FROM documents),
tok AS (
  SELECT doc_id, pos, item FROM (
    SELECT doc_id, unnest(s) AS item, (generate_subscripts(s, 1) - 1)::INTEGER AS pos
    FROM (SELECT doc_id, string_split(text, ' ') AS s FROM norm))
  WHERE item <> ''),
dfreq AS (SELECT item, count(DISTINCT doc_id) AS df FROM tok GROUP BY item),
ranked AS (SELECT item, row_number() OVER (ORDER BY df DESC, item) AS rk FROM dfreq),
dict_tok AS (SELECT t.doc_id, t.pos, t.item FROM tok t JOIN ranked r ON r.item = t.item AND r.rk <= 10000),
kept AS (SELECT t.doc_id, t.pos, t.item FROM dict_tok t JOIN ranked r ON r.item = t.item AND r.rk > 20),
txs AS (
  SELECT doc_id AS tid, list(item ORDER BY fp) AS items
  FROM (SELECT doc_id, item, min(pos) AS fp FROM kept GROUP BY doc_id, item) GROUP BY doc_id), firsts AS (
  SELECT item, tid, p FROM (
    SELECT item, tid, p, row_number() OVER (PARTITION BY item ORDER BY tid, p) AS r
    FROM (SELECT tid, unnest(items) AS item, generate_subscripts(items, 1) AS p FROM txs))
  WHERE r = 1)
SELECT item, (row_number() OVER (ORDER BY tid, p) - 1)::BIGINT AS feature_idx FROM firsts
