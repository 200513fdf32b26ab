SELECT row_number() OVER (ORDER BY personal) AS keyorganizacion, nombre AS sectorista,
       descripcion AS sucursal, personal AS idpersonal
FROM personal
JOIN multitabla ON tipo = 'TIENDA' AND valor = idtienda
WHERE length(nombre) <= 50 AND length(descripcion) <= 50
