SELECT * FROM irr_rows()
