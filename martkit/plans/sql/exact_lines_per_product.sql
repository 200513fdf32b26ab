SELECT producto, count(*) AS lineas
FROM detadoc
WHERE producto IS NOT NULL
GROUP BY producto
