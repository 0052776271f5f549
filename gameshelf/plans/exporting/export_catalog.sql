SELECT row_number() OVER (ORDER BY id) AS row_no, * FROM games
