-- uses: response_figures
SELECT date, id, channel, variation_name, COLUMNS('^conversions'), unique_recipients, revenue
FROM response_figures
