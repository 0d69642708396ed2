-- Rules with keywords split on every comma, trimmed and lower-cased.
SELECT system_type, log_file_path,
       list_transform(string_split(key_words, ','),
                      lambda k: lower(trim(k, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '))) AS keywords
FROM scan_rules
