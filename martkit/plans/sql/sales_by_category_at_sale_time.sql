WITH sales AS (
    SELECT documento, tipodoc, h.cliente, fecha, zona,
           CASE lower(rtrim(calificacion, ' '))
               WHEN 'a' THEN 'ALTA' WHEN 'b' THEN 'MEDIA' ELSE 'NORMAL'
           END AS categoria
    FROM documento h
    JOIN cliente c ON c.cliente = h.cliente AND c.fechacarga <= h.fecha
    QUALIFY row_number() OVER (PARTITION BY documento, tipodoc ORDER BY c.fechacarga DESC) = 1
)
SELECT year(fecha)::INT AS anual, idciudad, categoria, count(DISTINCT cliente) AS clientes,
       sum(cantidad * precunit) AS venta
FROM detadoc
JOIN sales USING (documento, tipodoc)
JOIN zona USING (zona)
WHERE idciudad IS NOT NULL AND cantidad * precunit IS NOT NULL
GROUP BY ALL
