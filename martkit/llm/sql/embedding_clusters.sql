WITH RECURSIVE points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    (
        SELECT 0 AS step, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, point AS centroid
        FROM points QUALIFY cluster < 40
    )
    UNION ALL
    SELECT step + 1, cluster, coalesce(mean, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(x ORDER BY axis) AS mean
        FROM (
            SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS x
            FROM (
                SELECT point, cluster FROM points, centroids
                QUALIFY row_number() OVER (
                    PARTITION BY vec_id
                    ORDER BY list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)]), cluster
                ) = 1
            ), range(1, 65) AS axes(axis)
            GROUP BY cluster, axis
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE step < 5
), nearest AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest
