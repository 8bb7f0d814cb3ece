-- Distinct bit positions of the base-31 polynomial hash of the decimal user id, mod 2^30.
WITH pv AS (SELECT ts - ts % 3600 AS h, CAST(user_id AS VARCHAR) AS s FROM user_behavior WHERE behavior = 'pv'),
hashed AS (SELECT h, list_reduce(list_transform(string_split(s, ''), lambda c: CAST(ascii(c) AS BIGINT)),
                                 lambda acc, x: (acc * 31 + x) % 1073741824, 0) AS p FROM pv)
SELECT make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       count(DISTINCT p) AS visitors
FROM hashed GROUP BY h
