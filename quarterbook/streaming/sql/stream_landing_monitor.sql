SELECT
    landing_day, year, quarter,
    count(*) AS line_count,
    count(*) - count(readable_amount) AS unreadable_amounts,
    (landing_day - last_day(period_start + INTERVAL 2 MONTH))::INTEGER AS days_after_quarter
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landing_day FROM labelled_lines WHERE in_period_file)
GROUP BY landing_day, year, quarter, period_start
