SELECT * FROM share_rollup WHERE provider_type = 'Image'
