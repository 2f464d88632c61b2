SELECT
    date,
    chnl_no AS utm_campaign_source,
    chnl_detail_no_num AS utm_campaign_name,
    conversion AS bi_conversion,
    conversion_revenue AS bi_revenue
FROM bi_conversions
