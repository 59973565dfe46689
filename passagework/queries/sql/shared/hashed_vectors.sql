-- The non-zero positions, and the squared length, of the hashed vector of each row of `texts(side, key, text)`.
digests AS (
    SELECT side, key, md5(unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'))) AS digest FROM texts
),
hashed AS (
    SELECT side, key, ('0x' || digest[1:8])::BIGINT % 1024 AS slot,
        sum(1 - 2 * (('0x' || digest[9:10])::INT % 2))::DOUBLE AS weight
    FROM digests GROUP BY ALL
),
squares AS (
    SELECT side, key, coalesce(sum(weight * weight), 0) AS square
    FROM texts LEFT JOIN hashed USING (side, key) WHERE text IS NOT NULL GROUP BY ALL
)
