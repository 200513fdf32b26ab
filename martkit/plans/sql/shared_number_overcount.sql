SELECT year(fecha)::INT AS anual, h.tipodoc,
       count(*) FILTER (l.tipodoc = h.tipodoc) AS lineas_propias,
       count(*) FILTER (l.tipodoc <> h.tipodoc) AS lineas_ajenas,
       coalesce(sum(cantidad * precunit) FILTER (l.tipodoc = h.tipodoc), 0) AS venta_propia,
       coalesce(sum(cantidad * precunit) FILTER (l.tipodoc <> h.tipodoc), 0) AS venta_ajena,
       count(DISTINCT documento) FILTER (l.tipodoc <> h.tipodoc) AS documentos_afectados
FROM (SELECT DISTINCT * FROM documento) h
JOIN detadoc l USING (documento)
WHERE fecha IS NOT NULL
GROUP BY anual, h.tipodoc
