WITH customers AS (
    SELECT upper(rtrim(c.cliente, ' ')) AS idcliente, t.descripcion AS ciudad
    FROM cliente c
    JOIN zona z USING (zona)
    JOIN multitabla t ON t.tipo = 'CIUDAD' AND t.valor = z.idciudad
    JOIN multitabla k ON k.tipo = '01' AND k.valor = c.tipocliente
    WHERE length(c.nombre) <= 50 AND length(k.descripcion) <= 50
      AND length(z.descripcion) <= 50 AND length(t.descripcion) <= 50
    QUALIFY row_number() OVER (PARTITION BY idcliente ORDER BY fechacarga DESC, c.cliente) = 1
), products AS (
    SELECT p.producto, l.descripcion AS linea
    FROM producto p
    JOIN marca b USING (marca)
    JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
    WHERE length(p.descripcion) <= 50 AND length(b.descripcion) <= 50
      AND length(l.descripcion) <= 50 AND length(s.descripcion) <= 50
)
SELECT year(fecha)::INT AS anual, ciudad, linea, count(*) AS lineas,
       coalesce(sum(cantidad * precunit), 0) AS venta
FROM detadoc
JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
LEFT JOIN customers ON idcliente = upper(rtrim(cliente, ' '))
LEFT JOIN products USING (producto)
GROUP BY ALL
