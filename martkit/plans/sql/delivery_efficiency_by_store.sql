WITH deliveries AS (
    SELECT DISTINCT *, fechaentrega::DATE - fechaprogramada::DATE AS delay FROM documento
)
SELECT idtienda, year(fecha) || '-T' || quarter(fecha) AS trimestre,
       count(*) FILTER (delay <= 0) AS bueno,
       count(*) FILTER (delay IN (1, 2)) AS regular,
       count(*) FILTER (delay IN (3, 4, 5)) AS malo,
       count(*) FILTER (delay > 5) AS muy_malo,
       count(*) FILTER (delay IS NULL) AS sin_plazo,
       median(delay::DOUBLE) AS plazo_mediano
FROM deliveries
JOIN personal USING (personal)
WHERE fecha IS NOT NULL AND idtienda IS NOT NULL
GROUP BY ALL
