printf('%.4f', ((close - open) / open) * 100)::DOUBLE + 0.0
