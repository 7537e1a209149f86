-- ZIP links of the bulk manifests, exact mime type, non-null link
SELECT url, json_extract_string(f, '$.link') AS link
FROM (SELECT url, unnest(json_extract(body, '$.files[*]')) AS f FROM bulk_manifests)
WHERE json_extract_string(f, '$.mimeType') = 'application/zip'
  AND json_extract_string(f, '$.link') IS NOT NULL
