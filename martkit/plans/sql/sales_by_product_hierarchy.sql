WITH yearly AS (
    SELECT year(fecha)::INT AS anual, b.marca AS idmarca, b.linea AS idlinea,
           b.descripcion AS marca, l.descripcion AS linea, s.descripcion AS proveedor,
           sum(cantidad * precunit) AS venta
    FROM detadoc
    JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
    JOIN producto p USING (producto)
    JOIN marca b ON b.marca = p.marca
    JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
    WHERE fecha IS NOT NULL AND cantidad * precunit IS NOT NULL
    GROUP BY ALL
)
SELECT y.anual, y.idmarca, y.marca, y.linea, y.proveedor, y.venta, e.venta AS venta_anterior,
       y.venta::DOUBLE / nullif(sum(y.venta) OVER (PARTITION BY y.anual, y.idlinea), 0)::DOUBLE
           AS participacion
FROM yearly y
LEFT JOIN yearly e ON e.idmarca = y.idmarca AND e.anual = y.anual - 1
