SELECT cliente, producto, min(fecha) AS first_bought
FROM detadoc
JOIN documento USING (documento, tipodoc)
JOIN producto USING (producto)
WHERE cantidad > 0 AND cliente IS NOT NULL AND fecha IS NOT NULL
GROUP BY cliente, producto
