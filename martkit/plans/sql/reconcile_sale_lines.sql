WITH sides AS (
    SELECT documento, tipodoc, producto, cantidad, precunit, true AS sent FROM detadoc
    UNION ALL
    SELECT documento, tipodoc, producto, cantidad, precunit, false FROM detadoc_llegadas
    QUALIFY row_number() OVER (PARTITION BY documento, tipodoc, nrolinea ORDER BY fechacarga DESC) = 1
)
SELECT documento, tipodoc, producto, cantidad, precunit,
       count(*) FILTER (sent) AS en_origen, count(*) FILTER (NOT sent) AS en_llegadas,
       en_llegadas - en_origen AS diferencia
FROM sides
GROUP BY documento, tipodoc, producto, cantidad, precunit
HAVING diferencia <> 0
