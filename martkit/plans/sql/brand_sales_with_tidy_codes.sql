WITH products AS (
    SELECT upper(rtrim(producto, ' ')) AS code, producto AS listed_as,
           upper(rtrim(marca, ' ')) AS brand
    FROM producto
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY producto) = 1
)
SELECT brand AS marca, count(*) AS lineas,
       count(*) FILTER (producto <> listed_as) AS recuperadas,
       coalesce(sum(cantidad * precunit), 0) AS venta
FROM detadoc
JOIN products ON upper(rtrim(producto, ' ')) = code
WHERE brand IN (SELECT upper(rtrim(marca, ' ')) FROM marca)
GROUP BY brand
