SELECT marca, year(fecha)::INT AS anual, count(DISTINCT cliente) AS clientes
FROM detadoc
JOIN documento USING (documento, tipodoc)
JOIN producto USING (producto)
WHERE fecha IS NOT NULL AND cliente IS NOT NULL AND marca IS NOT NULL
GROUP BY marca, anual
ORDER BY marca, anual
