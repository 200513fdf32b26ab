WITH cities AS (
    SELECT cliente, idciudad
    FROM (FROM cliente QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY fechacarga DESC) = 1)
    JOIN zona USING (zona)
), bought AS (
    SELECT DISTINCT marca, cliente, year(fecha) || '-T' || quarter(fecha) AS trimestre,
           4 * year(fecha) + quarter(fecha) AS n
    FROM detadoc JOIN producto USING (producto) JOIN documento USING (documento, tipodoc) JOIN cities USING (cliente)
    WHERE marca IS NOT NULL AND idciudad IS NOT NULL AND fecha IS NOT NULL
), paused AS (
    SELECT *, n - lag(n) OVER (PARTITION BY marca, cliente ORDER BY n) AS pause FROM bought
)
SELECT marca, trimestre, count(*) AS clientes, count(*) FILTER (pause IS NULL) AS nuevos,
       count(*) FILTER (pause = 1) AS retenidos, count(*) FILTER (pause > 1) AS recuperados
FROM paused
GROUP BY marca, trimestre
