-- The passages whose embedding holds 64 finite numbers.
valid_passages AS (
    SELECT *, embedding::DOUBLE[] AS vector FROM passages
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)
