-- Each person of January and February 2026 meets the lines of that month's last two quarters.
SELECT * FROM corporate_rows
