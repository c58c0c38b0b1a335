-- uses: daily_uv
SELECT * FROM daily_uv
