SELECT folder, file_name, row_no, ascii_output
FROM gated_pairs
