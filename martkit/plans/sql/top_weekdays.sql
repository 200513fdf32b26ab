SELECT dayname(fecha) AS diasemana, sum(cantidad * precunit) AS venta
FROM detadoc
JOIN documento USING (documento, tipodoc)
JOIN producto USING (producto)
WHERE year(fecha) = 2006 AND quarter(fecha) = 1 AND marca = 'M1'
GROUP BY diasemana
ORDER BY venta DESC NULLS LAST, diasemana
LIMIT 3
