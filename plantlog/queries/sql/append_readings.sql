SELECT * FROM staged_readings EXCEPT SELECT * FROM stored_readings
