SELECT DISTINCT property_type, room_type, accommodates FROM stage
