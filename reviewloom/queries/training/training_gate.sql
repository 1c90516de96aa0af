SELECT folder, file_name, row_no, instruction_chars, output_chars, verdict
FROM gated_pairs
