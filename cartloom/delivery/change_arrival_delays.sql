-- Changes by the started days of their delay, with the share that is at most that late.
WITH delays AS (
    SELECT CAST(greatest(ceil((epoch_us(received_at) - epoch_us(changed_at)) / 86400e6), 0) AS INTEGER) AS days_late,
        count(*) AS changes
    FROM order_changes GROUP BY ALL
)
SELECT *, sum(changes) OVER (ORDER BY days_late) / sum(changes) OVER () AS share_in_time FROM delays
