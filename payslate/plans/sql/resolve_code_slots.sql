SELECT * FROM code_slot
