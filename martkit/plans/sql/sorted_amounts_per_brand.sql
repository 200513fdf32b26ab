SELECT marca, list_sort(list(cantidad * precunit)) AS amounts
FROM detadoc
JOIN producto USING (producto)
WHERE marca IS NOT NULL AND cantidad * precunit IS NOT NULL
GROUP BY marca
