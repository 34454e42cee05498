SELECT *, row_number() OVER (ORDER BY participant_id) AS odd_row_number
FROM demographics
QUALIFY odd_row_number % 2 = 1
