SELECT * FROM suburbs
