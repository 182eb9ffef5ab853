WITH {manifest_lines}
SELECT manifest, line_no, name, reason IS NULL AS kept, reason FROM manifest_report
