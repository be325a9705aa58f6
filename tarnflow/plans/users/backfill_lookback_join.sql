-- uses: join_streams_lookback
SELECT * FROM join_streams_lookback
