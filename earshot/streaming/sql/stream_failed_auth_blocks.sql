-- uses: blocked_addresses
SELECT * FROM blocked_addresses
