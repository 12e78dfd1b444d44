SELECT file_path, modified_at FROM log_files WHERE lower(right(file_path, 4)) IN ('.csv', '.zip')
