printf('%.2f', (high + low + open + close) / 4)::DOUBLE + 0.0
