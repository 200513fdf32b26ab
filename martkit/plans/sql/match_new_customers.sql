WITH versions AS (
    SELECT DISTINCT upper(rtrim(cliente, ' ')) AS code, nullif(lower(trim(nombre, ' ')), '') AS name,
           min(fechacarga) OVER (PARTITION BY upper(rtrim(cliente, ' '))) >= TIMESTAMP '2009-01-01' AS is_new
    FROM cliente WHERE cliente IS NOT NULL
), close AS (
    -- levenshtein counts bytes, of which a code point has four at most.
    SELECT a.code, b.code AS known, a.name AS one, b.name AS other,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS letters
    FROM (FROM versions WHERE is_new) a, (FROM versions WHERE NOT is_new) b
    WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 2 THEN levenshtein(a.name, b.name) <= 8 END
), measured AS (
    SELECT code, known,
           levenshtein(translate(one, letters, single_bytes), translate(other, letters, single_bytes))::INT AS distancia
    FROM close, (SELECT string_agg(chr(n::INT), '') AS single_bytes FROM range(1, 128) AS codes(n))
), best AS (
    FROM measured WHERE distancia <= 2
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY distancia, known) = 1
)
SELECT code AS idcliente, known AS idcliente_conocido, distancia
FROM (SELECT DISTINCT code FROM versions WHERE is_new) LEFT JOIN best USING (code)
