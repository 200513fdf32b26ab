WITH RECURSIVE traits AS (
    SELECT upper(rtrim(cliente, ' ')) AS idcliente, unnest(['ruc', 'nombre']) AS kind,
           nullif(lower(trim(unnest([ruc, nombre]), ' ')), '') AS trait
    FROM cliente
), links AS (
    SELECT DISTINCT a.idcliente AS here, b.idcliente AS there
    FROM traits a
    JOIN traits b USING (kind, trait)
), reachable AS (
    SELECT idcliente, idcliente AS other FROM traits
    UNION
    SELECT idcliente, there FROM reachable JOIN links ON here = other
)
SELECT idcliente, min(other) AS grupo, count(DISTINCT other) AS miembros
FROM reachable
GROUP BY idcliente
