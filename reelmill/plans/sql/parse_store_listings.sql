SELECT line_id, listing_id, fields[1] AS permissions, fields[3] AS owner, fields[4] AS owner_group,
    CASE WHEN regexp_full_match(fields[5], '[0-9]{1,18}') THEN fields[5]::BIGINT END AS size_bytes,
    fields[6] || ' ' || fields[7] AS modified, fields[8] AS name
FROM (SELECT *, regexp_extract_all(line_text, '[^\pZ\t-\r\x1C-\x1F\x85]+') AS fields FROM listing_lines)
WHERE NOT starts_with(line_text, 'Found') AND len(fields) >= 8
