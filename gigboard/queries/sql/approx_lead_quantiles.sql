SELECT layout, count(*) AS n_rows, quantile_disc(lead, 0.1) AS p10, quantile_disc(lead, 0.5) AS p50,
    quantile_disc(lead, 0.9) AS p90, quantile_disc(lead, 0.99) AS p99
FROM (SELECT layout, (date - as_of::DATE)::INT AS lead FROM assessed JOIN sources USING (source) WHERE good)
GROUP BY ROLLUP (layout)
HAVING n_rows > 0
