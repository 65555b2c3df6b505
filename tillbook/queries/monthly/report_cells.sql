-- uses: july_sheets, cells
SELECT * EXCLUDE (source) FROM cells
