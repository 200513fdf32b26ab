WITH latest AS (
    SELECT cliente, nombre FROM cliente
    QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY fechacarga DESC) = 1
)
SELECT year(fecha)::INT AS anual, documento, tipodoc, producto, descripcion, cantidad,
       (cantidad * precunit)::DECIMAL(29, 6) AS subtotal, nombre AS cliente, fecha
FROM detadoc
JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
JOIN producto USING (producto)
JOIN latest USING (cliente)
WHERE fecha IS NOT NULL
