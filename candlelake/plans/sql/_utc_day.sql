(DATE '1970-01-01' + CAST((open_time - (((open_time % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER))
