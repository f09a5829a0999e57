((high - low) / ((high + low) / 2)) * 100
