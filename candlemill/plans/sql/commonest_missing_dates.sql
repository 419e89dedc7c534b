SELECT day AS missing_date, count(*) AS file_count, (row_number() OVER (ORDER BY count(*) DESC, day))::INT AS date_rank
FROM {{file_gaps}} GROUP BY day QUALIFY date_rank <= 5
