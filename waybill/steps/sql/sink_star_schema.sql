SELECT * FROM star_totals
