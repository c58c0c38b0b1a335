-- uses: calendar_days, history
SELECT * FROM calendar_days WHERE calendar IN (SELECT event_date FROM history)
