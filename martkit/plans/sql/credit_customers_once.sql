WITH latest AS (
    SELECT * FROM cliente
    QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY fechacarga DESC) = 1
)
SELECT cliente, nombre, saldo, calificacion,
       count(DISTINCT (documento, tipodoc)) AS documentos, max(fecha) AS ultima_compra
FROM latest
JOIN documento USING (cliente)
WHERE credito AND saldo > 0
GROUP BY ALL
