SELECT row_number() OVER (ORDER BY fecha NULLS LAST, tipodoc, documento) AS keydocumento, *
FROM (SELECT DISTINCT documento, tipodoc, fecha FROM documento)
