-- uses: channel_day_mart
FROM channel_day_mart
