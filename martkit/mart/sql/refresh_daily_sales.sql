SELECT fecha::DATE AS idfecha, count(DISTINCT (documento, tipodoc)) AS documentos,
       count(*) AS lineas, sum(cantidad * precunit) AS venta,
       CASE
           WHEN year(min(fechacarga)) >= 2009 THEN 'inserted'
           WHEN year(max(fechacarga)) >= 2009 THEN 'updated'
           ELSE 'kept'
       END AS accion
FROM detadoc
JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
WHERE fecha IS NOT NULL AND cantidad * precunit IS NOT NULL
GROUP BY idfecha
