SELECT documento, h.tipodoc, producto, descripcion, cantidad,
       (cantidad * precunit)::DECIMAL(29, 6) AS subtotal, nombre AS cliente, fecha
FROM documento h
JOIN cliente USING (cliente)
JOIN detadoc USING (documento)
JOIN producto USING (producto)
WHERE year(fecha) = 2009
