-- The least-squares line through the logarithms of each title's first 56 days.
-- uses: title_days
SELECT
    title_jk,
    count(*)::INT AS points,
    exp(regr_intercept(ln(day_revenue), age)) AS opening_level,
    exp(7 * regr_slope(ln(day_revenue), age)) AS weekly_hold
FROM title_days
WHERE age <= 55 AND day_revenue > 0
GROUP BY title_jk
HAVING points >= 7
