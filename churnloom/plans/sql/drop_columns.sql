SELECT * EXCLUDE (msno) FROM train_encoded
