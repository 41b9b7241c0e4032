WITH k AS (SELECT chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS ws),
r AS (SELECT batch_id, YEAR, loaded_at, substr(regexp_replace(YEAR, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), 1, 4) AS h FROM estimate_rows, k),
y AS (SELECT *, CAST(h AS INTEGER) AS yy FROM r WHERE regexp_full_match(h, '[0-9]{4}')),
l AS (SELECT * FROM y WHERE loaded_at >= make_timestamptz(yy + 2, 1, 1, 0, 0, 0, 'UTC'))
SELECT batch_id, YEAR, CAST(count(*) AS BIGINT) AS n_rows, max(loaded_at) AS loaded_at,
       CAST(floor((epoch(max(loaded_at)) - epoch(make_timestamptz(any_value(yy) + 1, 1, 1, 0, 0, 0, 'UTC'))) / 86400) AS INTEGER) AS days_late
FROM l GROUP BY batch_id, YEAR
