-- Every query against every embedding, by the number of elements that differ in being positive.
WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, s.vec_id AS neighbour_id,
           len([1 FOR pair IN list_zip(q.bits, s.bits) IF pair[1] <> pair[2]]) AS distance
    FROM signs AS q JOIN signs AS s ON q.vec_id <> s.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank,
       neighbour_id, distance
FROM distances
QUALIFY rank <= 10
