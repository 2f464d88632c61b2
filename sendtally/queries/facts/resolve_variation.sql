-- uses: flatten_single_channel
SELECT date, id, original_name, variation_name, utm_campaign_name FROM flatten_single_channel
