SELECT DISTINCT word AS item FROM dict_lines WHERE NOT regexp_full_match(word, '[ \t\n\x0B\f\r]*')
