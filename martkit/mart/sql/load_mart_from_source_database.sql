WITH codes AS (
    SELECT tipo, upper(rtrim(valor, ' ')) AS code, descripcion FROM multitabla
    QUALIFY row_number() OVER (PARTITION BY tipo, code ORDER BY valor) = 1
), zones AS (
    SELECT upper(rtrim(zona, ' ')) AS code, * FROM zona
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY zona) = 1
), brands AS (
    SELECT upper(rtrim(marca, ' ')) AS code, * FROM marca
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY marca) = 1
), members (dimension, miembro, etiqueta) AS (
    SELECT 'dimcliente', upper(rtrim(c.cliente, ' ')) AS id,
           z.descripcion || '|' || t.descripcion || '|' || k.descripcion
    FROM cliente c
    JOIN zones z ON z.code = upper(rtrim(c.zona, ' '))
    JOIN codes t ON t.tipo = 'CIUDAD' AND t.code = upper(rtrim(z.idciudad, ' '))
    JOIN codes k ON k.tipo = '01' AND k.code = upper(rtrim(c.tipocliente, ' '))
    WHERE length(c.nombre) <= 50 AND length(k.descripcion) <= 50
      AND length(z.descripcion) <= 50 AND length(t.descripcion) <= 50
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fechacarga DESC, c.cliente) = 1
    UNION ALL
    SELECT 'dimproducto', p.producto, b.descripcion || '|' || l.descripcion || '|' || s.descripcion
    FROM producto p
    JOIN brands b ON b.code = upper(rtrim(p.marca, ' '))
    JOIN codes l ON l.tipo = 'LINEA' AND l.code = upper(rtrim(b.linea, ' '))
    JOIN codes s ON s.tipo = 'PROVEEDOR' AND s.code = upper(rtrim(b.proveedor, ' '))
    WHERE length(p.descripcion) <= 50 AND length(b.descripcion) <= 50
      AND length(l.descripcion) <= 50 AND length(s.descripcion) <= 50
    UNION ALL
    SELECT 'dimorganizacion', personal, descripcion
    FROM personal JOIN codes ON tipo = 'TIENDA' AND code = upper(rtrim(idtienda, ' '))
    WHERE length(nombre) <= 50 AND length(descripcion) <= 50
    UNION ALL
    SELECT 'dimtiempo', day::VARCHAR, year(day) || '-T' || quarter(day)
    FROM (SELECT fecha::DATE AS day FROM documento UNION SELECT fepago::DATE FROM cronograma)
    WHERE day IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY miembro) AS clave FROM members
