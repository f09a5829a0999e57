WITH features AS (
    SELECT product, timestamp, ln(close / open) AS x, ln(high / low) AS y, ln(1 + volume) AS z FROM stored_candles
), models AS (
    SELECT product, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
           var_samp(x) + 1e-8 AS xx, var_samp(y) + 1e-8 AS yy, var_samp(z) + 1e-8 AS zz,
           covar_samp(x, y) AS xy, covar_samp(x, z) AS xz, covar_samp(y, z) AS yz
    FROM features WHERE timestamp < 1763337600
    GROUP BY product HAVING count(*) >= 48
), centred AS (
    SELECT *, x - mx AS a, y - my AS b, z - mz AS c
    FROM features JOIN models USING (product) WHERE timestamp >= 1763337600
)
SELECT product, timestamp,
       (a * a * (yy * zz - yz * yz) + b * b * (xx * zz - xz * xz) + c * c * (xx * yy - xy * xy)
        + 2 * (a * b * (xz * yz - xy * zz) + a * c * (xy * yz - xz * yy) + b * c * (xy * xz - xx * yz)))
       / (xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz) + xz * (xy * yz - xz * yy)) AS score,
       score > 16.27 AS anomalous
FROM centred
