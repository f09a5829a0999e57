make_timestamp(timestamp * 1000000 + round_even((ts - timestamp) * 1000000, 0)::BIGINT)
