SELECT
    file_name,
    dataset,
    string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines,
    if(lines[1] = '', [], string_split(lines[1], ',')) AS header
FROM landing_files
