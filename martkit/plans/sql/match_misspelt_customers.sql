WITH versions AS (
    SELECT DISTINCT upper(rtrim(cliente, ' ')) AS code,
           nullif(lower(trim(nombre, ' ')), '') AS name, nullif(lower(trim(ruc, ' ')), '') AS ruc
    FROM cliente
), close AS (
    -- levenshtein counts bytes, of which a code point has four at most.
    SELECT a.code AS idcliente, b.code AS otro_idcliente, a.name AS one, b.name AS other,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS letters
    FROM versions a JOIN versions b ON a.code < b.code
    WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 2 THEN levenshtein(a.name, b.name) <= 8 END
), measured AS (
    SELECT idcliente, otro_idcliente,
           min(levenshtein(translate(one, letters, single_bytes), translate(other, letters, single_bytes)))::INT AS distancia
    FROM close, (SELECT string_agg(chr(n::INT), '') AS single_bytes FROM range(1, 128) AS codes(n))
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM versions a JOIN versions b USING (ruc) WHERE a.code = idcliente AND b.code = otro_idcliente
) AS mismo_ruc
FROM measured WHERE distancia <= 2
