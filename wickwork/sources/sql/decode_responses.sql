SELECT response_id, pos, product, ${finite_fields} FROM (${response_elements})
