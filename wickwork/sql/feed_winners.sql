SELECT * FROM (${valid_feed}) ${last_arrival_wins}
