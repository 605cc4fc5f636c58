SELECT metric, x, full_date, intercept + slope * x AS predicted FROM points JOIN fits USING (metric)
