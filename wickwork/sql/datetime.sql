make_timestamp(timestamp * 1000000)
