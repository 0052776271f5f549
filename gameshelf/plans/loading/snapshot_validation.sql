-- uses: inspected_files
SELECT file_id, file_name, verdict, if(verdict IN ('ok', 'bad_id'), len(items), NULL) AS records
FROM inspected_files
