-- uses: detail_summary
SELECT request_id, id, messages FROM detail_summary
