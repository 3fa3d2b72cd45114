-- Every archived row, with empty text as null.
SELECT * FROM feed_rows
