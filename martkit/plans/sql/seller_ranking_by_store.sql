WITH yearly AS (
    SELECT year(fecha)::INT AS anual, idtienda, t.descripcion AS sucursal,
           personal AS idpersonal, nombre AS sectorista,
           count(DISTINCT (documento, tipodoc)) AS documentos, sum(cantidad * precunit) AS venta
    FROM detadoc
    JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
    JOIN personal USING (personal)
    JOIN multitabla t ON t.tipo = 'TIENDA' AND t.valor = idtienda
    WHERE fecha IS NOT NULL AND cantidad * precunit IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY anual, idtienda ORDER BY venta DESC))::INT AS puesto
FROM yearly
