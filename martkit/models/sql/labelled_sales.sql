SELECT DISTINCT documento, tipodoc, (fechaentrega::DATE - fechaprogramada::DATE)::INT AS plazo,
       if(satisfaccion BETWEEN 0 AND 10, satisfaccion < 7, NULL) AS detractor,
       year(fecha) >= 2009 AS held_out
FROM documento
WHERE fecha IS NOT NULL
