SELECT row_number() OVER (ORDER BY p.producto) AS keyproducto, b.descripcion AS marca,
       l.descripcion AS linea, s.descripcion AS proveedor, p.descripcion AS producto,
       p.producto AS idproducto
FROM producto p
JOIN marca b USING (marca)
JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
WHERE length(p.descripcion) <= 50 AND length(b.descripcion) <= 50
  AND length(l.descripcion) <= 50 AND length(s.descripcion) <= 50
