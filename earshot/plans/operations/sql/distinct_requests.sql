SELECT DISTINCT * FROM api_requests
