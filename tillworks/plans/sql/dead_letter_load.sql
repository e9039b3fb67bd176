SELECT * FROM loaded_dead_letters
