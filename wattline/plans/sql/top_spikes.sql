SELECT readingtime AS ts, readingvalue AS energy_value FROM trend_in ORDER BY readingvalue DESC, readingtime, meterid LIMIT 20
