-- uses: response_figures
SELECT date, id, channel, variation_name, sent FROM response_figures WHERE channel = 'webhook'
