-- uses: response_figures
SELECT
    date, id, channel, variation_name, sent, opens, unique_opens, clicks, unique_clicks, delivered
FROM response_figures
WHERE channel = 'email'
