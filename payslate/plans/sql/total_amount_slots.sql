SELECT * FROM amount_slot
