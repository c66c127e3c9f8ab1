SELECT file, line_no, word FROM (
  SELECT 'dict' AS file, line_no, word FROM dict_lines
  UNION ALL SELECT 'stop' AS file, line_no, word FROM stop_lines)
WHERE NOT regexp_full_match(word, '[a-z0-9\t\x0B\f\r]+')
