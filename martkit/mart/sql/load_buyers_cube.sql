WITH cities AS (
    SELECT cliente, idciudad
    FROM (FROM cliente QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY fechacarga DESC) = 1)
    JOIN zona USING (zona)
), lines AS (
    SELECT marca, idciudad, cliente,
           unnest([year(fecha) || '-T' || quarter(fecha), year(fecha)::VARCHAR, 'TOTAL']) AS periodo
    FROM detadoc JOIN producto USING (producto)
    JOIN (SELECT DISTINCT documento, tipodoc, cliente, fecha FROM documento) USING (documento, tipodoc)
    JOIN cities USING (cliente)
    WHERE marca IS NOT NULL AND idciudad IS NOT NULL AND fecha IS NOT NULL
)
SELECT marca, idciudad, periodo, count(DISTINCT cliente) AS clientes, count(*) AS lineas
FROM lines GROUP BY periodo, CUBE (marca, idciudad)
