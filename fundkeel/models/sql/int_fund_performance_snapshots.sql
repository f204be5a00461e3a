SELECT * FROM dated_positions()
