-- uses: split_lines
SELECT line_id, ip, access_time, request, reject_reason FROM split_lines
