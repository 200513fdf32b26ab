WITH schedules AS (
    SELECT documento, tipodoc, count(*) AS cuotas,
           coalesce(sum(importe), 0)::DECIMAL(29, 4) AS programado
    FROM (SELECT DISTINCT * FROM cronograma)
    GROUP BY ALL
)
SELECT documento, tipodoc, cuotas, programado, coalesce(sum(cantidad * precunit), 0) AS venta,
       programado - venta AS diferencia
FROM schedules
LEFT JOIN detadoc USING (documento, tipodoc)
GROUP BY documento, tipodoc, cuotas, programado
HAVING abs(diferencia) > 0.01
