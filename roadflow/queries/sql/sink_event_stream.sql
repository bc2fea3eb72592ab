SELECT replace(replace(value, chr(13), ' '), chr(10), ' ') AS value FROM live
