SELECT * FROM marked_ledger
