-- uses: flatten_single_channel, pivot_multi_channel
SELECT * FROM flatten_single_channel UNION ALL BY NAME SELECT * FROM pivot_multi_channel
