-- The keyword lines without white space at their ends.
SELECT file_name, line_no, regexp_replace(keyword, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS keyword
FROM filter_keywords
