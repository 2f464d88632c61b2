-- uses: response_figures
SELECT date, id, channel, variation_name, impressions, clicks, COLUMNS('button_clicks')
FROM response_figures
WHERE channel = 'trigger_in_app_message'
