-- Uses: archive_firings
WITH fired AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM archive_firings)
SELECT a.code AS code_a, b.code AS code_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM fired AS a JOIN fired AS b ON a.window_start = b.window_start AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
