"""Reading and writing: CSV points files, the model store, fit state and history, keyed upserts."""
