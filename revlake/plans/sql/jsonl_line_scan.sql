SELECT feed, file_name, line_no, trim(line, {line_ws}) AS line
FROM feed_lines
WHERE trim(line, {line_ws}) <> ''
