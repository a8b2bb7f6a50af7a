SELECT * FROM priority
