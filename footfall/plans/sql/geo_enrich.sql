-- uses: split_lines, address_places
SELECT line_id, ip, ip_number, country, province, city FROM split_lines JOIN address_places USING (ip)
