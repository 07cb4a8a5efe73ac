SELECT * EXCLUDE (place) FROM {lines_as_facts} WHERE place = 1
