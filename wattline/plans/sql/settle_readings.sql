SELECT meterid, readingtime, readingvalue, source_file, n_rows, corrected, sitename, utility FROM settled
