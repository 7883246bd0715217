SELECT file_id, line_no, status, CASE WHEN status <> 'loaded' THEN line_text END AS rejected_text
FROM $judged_lines
