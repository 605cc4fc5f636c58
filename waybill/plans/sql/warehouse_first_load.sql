WITH tallies (table_name, offered_rows, n_ids, loaded_rows, value_total) AS (
    SELECT 'dim_date', count(*), count(DISTINCT id_date), (SELECT count(*) FROM loaded_dates), NULL FROM date_file
    UNION ALL
    SELECT table_name,
        (SELECT count(*) FROM fact_rows f WHERE f.metric = m.metric),
        (SELECT count(DISTINCT fact_id) FROM fact_rows f WHERE f.metric = m.metric),
        (SELECT count(*) FROM loaded_facts f WHERE f.metric = m.metric),
        (SELECT coalesce(sum(value), 0) FROM loaded_facts f WHERE f.metric = m.metric)
    FROM metrics m
)
SELECT table_name, offered_rows, offered_rows - n_ids AS repeated_rows, n_ids - loaded_rows AS refused_rows,
    loaded_rows, value_total
FROM tallies
