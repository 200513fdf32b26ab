SELECT nombre, ruc, fecha, producto
FROM documento
JOIN cliente USING (cliente)
JOIN detadoc USING (documento)
JOIN producto USING (producto)
WHERE cliente = 'CL10' AND month(fecha) IN (1, 6, 12)
