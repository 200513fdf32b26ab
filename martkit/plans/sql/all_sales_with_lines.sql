SELECT documento, tipodoc, cliente, fecha, producto, cantidad, precunit
FROM (SELECT DISTINCT * FROM documento)
LEFT JOIN detadoc USING (documento, tipodoc)
