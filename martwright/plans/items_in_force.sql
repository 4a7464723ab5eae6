-- uses: latest_items
SELECT * FROM latest_items WHERE is_last_edition = 1
