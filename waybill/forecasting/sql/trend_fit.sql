SELECT * FROM fits
