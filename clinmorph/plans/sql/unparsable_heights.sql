-- Height texts that cannot be read as feet and inches, with their visit counts.
SELECT height, COUNT(*) AS rows
FROM (SELECT NULLIF(height, '') AS height FROM visit)
WHERE height IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(height, '^\s+|\s+$', '', 'g'), '([0-9]+)'' *([0-9]+(\.[0-9]+)?)?"?')
GROUP BY height
