SELECT cliente, (DATE '2010-07-01' - max(fecha)::DATE)::INT AS dias,
       count(DISTINCT (documento, tipodoc)) AS documentos, sum(cantidad * precunit) AS venta
FROM detadoc
JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
WHERE fecha::DATE BETWEEN '2005-01-01' AND '2010-06-30' AND cantidad * precunit IS NOT NULL
  AND cliente IN (SELECT cliente FROM cliente)
GROUP BY cliente
