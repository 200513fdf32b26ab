WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY documento, tipodoc) AS basket, producto
    FROM detadoc
    WHERE producto IS NOT NULL
), total AS (
    SELECT count(DISTINCT basket) AS baskets FROM items
), contained AS (
    SELECT basket, [producto] AS codes FROM items
    UNION ALL
    SELECT basket, list_append(codes, producto) AS longer
    FROM contained
    JOIN items USING (basket)
    WHERE producto > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT greatest(10, baskets / 1000) FROM total)
)
SELECT array_to_string(codes, '|') AS productos, len(codes)::INT AS tamano, count(*) AS canastas,
       count(*) / (SELECT baskets FROM total) AS soporte
FROM contained
WHERE len(codes) > 1
GROUP BY codes
