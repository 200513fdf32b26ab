WITH versions AS (
    SELECT upper(rtrim(cliente, ' ')) AS idcliente, fechacarga AS desde, zona,
           CASE lower(rtrim(calificacion, ' '))
               WHEN 'a' THEN 'ALTA' WHEN 'b' THEN 'MEDIA' ELSE 'NORMAL'
           END AS categoria
    FROM cliente
    QUALIFY row_number() OVER (PARTITION BY idcliente, fechacarga ORDER BY cliente) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW customer AS (PARTITION BY idcliente ORDER BY desde)
    QUALIFY categoria IS DISTINCT FROM lag(categoria) OVER customer
         OR zona IS DISTINCT FROM lag(zona) OVER customer
)
SELECT idcliente, (row_number() OVER customer)::INT AS periodo, categoria, zona, desde,
       lead(desde) OVER customer AS hasta
FROM changes
WINDOW customer AS (PARTITION BY idcliente ORDER BY desde)
