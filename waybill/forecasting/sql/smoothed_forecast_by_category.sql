WITH states AS (
    SELECT category_name, count(*) AS n_days, list_reduce(list([y, 0] ORDER BY order_day), lambda state, point: [
        0.3 * point[1] + 0.7 * (state[1] + state[2]),
        0.1 * (0.3 * point[1] + 0.7 * (state[1] + state[2]) - state[1]) + 0.9 * state[2]
    ]) AS final
    FROM (SELECT category_name, order_day, sum(sales_value) AS y
        FROM clean_lines WHERE sales_value IS NOT NULL GROUP BY ALL)
    GROUP BY category_name
)
SELECT category_name, step, n_days, final[1] + step * final[2] AS predicted_sales FROM states, steps
