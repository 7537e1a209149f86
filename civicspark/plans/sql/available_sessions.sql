-- per crawl and session with menu responses: whether a HEAD probe answered 200
SELECT crawl_id,
       CAST(regexp_extract(url, 'roll_call_lists/vote_menu_([0-9]+)_([0-9]+)\.xml$', 1) AS INTEGER) AS congress,
       CAST(regexp_extract(url, 'roll_call_lists/vote_menu_([0-9]+)_([0-9]+)\.xml$', 2) AS INTEGER) AS session,
       bool_or(method = 'HEAD' AND status = 200) AS available
FROM vote_responses
WHERE regexp_matches(url, 'roll_call_lists/vote_menu_[0-9]+_[0-9]+\.xml$')
GROUP BY ALL
