SELECT * FROM marked_ledger SEMI JOIN staged_marks USING (source_file, event)
