WITH listed AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM headers WHERE accepted
),
kinds AS (
    SELECT listed.*, cells[position] AS cell, CASE
        WHEN cells IS NULL THEN NULL
        WHEN cell IS NULL THEN 'null'
        WHEN regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE))
            THEN 'decimal'
        ELSE 'other'
    END AS kind
    FROM listed LEFT JOIN record_cells USING (file_name)
)
SELECT file_name, position, column_name, count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'other') AS n_other,
    CASE WHEN n_other > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double' WHEN n_integer > 0 THEN 'bigint' END
        AS inferred_type
FROM kinds GROUP BY file_name, position, column_name
