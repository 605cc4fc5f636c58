SELECT column_name, name, count(*) AS n_lines, first(name) OVER (
    PARTITION BY column_name, lower(nfc_normalize(regexp_replace(trim(name, ' '), ' +', ' ', 'g')))
    ORDER BY count(*) DESC, name
) AS usual_name
FROM clean_lines UNPIVOT (name FOR column_name IN (
    segment, cust_city, order_state, cust_country, category_name, department, shipping_mode, order_region
))
GROUP BY column_name, name QUALIFY name <> usual_name
