-- The date dimension after one build.
-- uses: reports, responses
SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day AS full_date,
    year(day)::INT AS year,
    quarter(day)::INT AS quarter,
    month(day)::INT AS month,
    strftime(day, '%b') AS month_name,
    dayofmonth(day)::INT AS day_of_month,
    dayofweek(day)::INT AS day_of_week,
    strftime(day, '%a') AS day_name,
    week(day)::INT AS week_of_year
FROM (SELECT DISTINCT revenue_date AS day FROM reports SEMI JOIN responses USING (title_jk))
